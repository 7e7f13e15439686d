"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each hash function, a Cartesian tree groups a text's passages by min-hash into compact windows.
2. A single shuffle pairs each repeated window with the first window that has the same min-hash, so the number of
   comparisons is linear rather than quadratic in the number of documents sharing a passage.
3. Interval joins find candidate passages with enough repeated min-hashes and align them with those first windows.
4. Candidates are verified by exact Jaccard similarity.
5. If every min-hash of a passage first occurs in an unrelated text, its true source is missed. The same applies to its
   exact copies, so these few passages are matched against each other by a hash of all their words.
6. The source of a near duplicate can be missed in the same way. Passages with enough repeated min-hashes that are not
   yet fully removed are therefore compared with all windows of those min-hashes, in `tillhouse.llm.passage_cells`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    deduplicate_and_group,
    limit_arrow_batch_size,
    get_list_offsets,
    to_list_array,
    map_groups,
    get_parent_indices,
    sliced_udf,
    iter_array_slices,
    to_struct_array,
)
from tillhouse.llm.compact_windows import (
    PassageMatch,
    Shingles,
    find_candidate_runs,
    merged_spans,
    find_unresolved_runs,
    verify_candidate_runs,
)
from tillhouse.llm.documents import (
    KEY,
    corpus_job,
    doc_id_from_key,
    with_doc_key,
    unpack_columns,
)
from tillhouse.llm.parcels import PACKED_ROWS_SCHEMA, unpack_rows, pack_rows_by_bucket
from tillhouse.llm.passage_cells import split_into_cells, find_similar_spans
from tillhouse.llm.words import SPAN_REMOVAL_SCHEMA, SPANS_SCHEMA, Words
from tillhouse.operators.lookup import SAMPLE_FRACTION, Lookup, find_hot_keys, sampled
from tillhouse.sources.scratch import HASH_WRITE_OPTIONS, keeps_only_result, materialize

# Source shingles are emitted in cells of this many passages, so each source document is tokenized only once.
_CELL_SIZE = 64

# Occurrences are matched one key bucket at a time. Using several buckets per task keeps task sizes balanced.
_ROWS_PER_BUCKET = 100_000
_BUCKETS_PER_TASK = 8

_OccurrenceMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_RUNS_SCHEMA = f"""struct<
    doc: long, variant: int,
    aligned: array<struct<source: struct<doc: long, variant: int>, shift: int, start: int, end: int>>,
    suspect: {SPANS_SCHEMA}, likely: {SPANS_SCHEMA}
>"""
_VERIFIED_SCHEMA = """struct<
    spans: array<struct<start: int, end: int, source_id: long>>, left: array<struct<key: long, start: int>>
>"""


def dedup_passages(docs: DataFrame, match: PassageMatch = PassageMatch()) -> DataFrame:
    """Return all rows with duplicate passages removed from `text`, keeping each passage in its first document.

    Adds `n_words` (original word count), `removed_spans` (word spans), `n_removed` (words removed) and `source_ids`
    (earlier documents containing those spans). Matching ignores ASCII case, ASCII punctuation and whitespace. Texts are
    never truncated for the search. Null, empty and short texts, and repeats within a document, are left unchanged. See
    `tillhouse.llm.documents` for the handling of null ids, duplicate rows, other columns and empty tables. Sources with
    a null id are omitted from `source_ids`.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = Words(texts)
        return to_struct_array(**words.cut(*words.located(spans)))

    joined = _find_repeated_spans(docs, match).join(with_doc_key(docs), "left")
    return unpack_columns(
        joined.withColumn(
            "cut",
            sliced_udf(remove_spans, f"struct<{SPAN_REMOVAL_SCHEMA}>")("text", "spans"),
        ),
        text=F.coalesce("cut.remainder", "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_cut"),
        removed_spans=F.col("cut.spans"),
        source_ids=F.coalesce("ids", F.array().cast("array<long>")),
    )


@corpus_job
def _find_repeated_spans(docs: DataFrame, match: PassageMatch) -> Lookup:
    """Build a lookup of each document's duplicate word `spans` and the `ids` of their source documents."""
    first_pass = _match_first_occurrences(docs, match)
    cells = split_into_cells(
        _texts(
            first_pass.filter("nearby IS NOT NULL").select(*KEY, "nearby", "unsettled"),
            docs,
        ),
        match,
    )
    matched = first_pass.filter("spans IS NOT NULL").select(*KEY, "spans", "ids")
    matches_by_doc = matched.union(
        _merge_spans_by_document(find_similar_spans(cells, match))
    ).groupBy(*KEY)
    spans, ids = (F.flatten(F.collect_list(name)) for name in ("spans", "ids"))
    return Lookup(
        matches_by_doc.agg(
            spans.alias("spans"), F.sort_array(F.array_distinct(ids)).alias("ids")
        ),
        *KEY,
    )


@keeps_only_result
def _match_first_occurrences(docs: DataFrame, match: PassageMatch) -> DataFrame:
    """Return each document's `spans` and `ids` matched via first occurrences, plus passages for the fallback search.

    The fallback search needs only this result, so the materialized windows are deleted before it starts.
    """
    repeated_windows = _find_later_occurrences(
        with_doc_key(docs).select(*KEY, "text"),
        _make_window_mapper(match),
        "centre",
        "start",
        "end",
    )
    runs = materialize(_candidates(repeated_windows, match))
    verified = materialize(
        _verify_runs(runs.filter("size(aligned) + size(suspect) > 0"), docs, match),
        HASH_WRITE_OPTIONS,
    )

    unmatched = verified.select(*KEY, F.inline("left"))
    exact_duplicates = _find_later_occurrences(
        unmatched, lambda batches: batches, "start"
    ).filter("foreign")
    end = F.col("start") + match.min_words
    spans = verified.select(*KEY, F.inline("spans")).union(
        exact_duplicates.select(*KEY, "start", end, doc_id_from_key(F.col("first")))
    )
    matched = materialize(_merge_spans_by_document(spans))
    return matched.join(
        _find_unresolved_passages(runs, matched, repeated_windows, match), KEY, "full"
    )


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("source_id")).alias("ids"),
    )
    return spans_by_doc.withColumn(
        "spans", sliced_udf(merged_spans, SPANS_SCHEMA)("spans")
    )


def _find_unresolved_passages(
    runs: DataFrame,
    matched: DataFrame,
    repeated_windows: DataFrame,
    match: PassageMatch,
) -> DataFrame:
    """Return unresolved candidates (`unsettled`) and passages with enough of their keys (`nearby`), per document."""

    def filter_unresolved(likely: pa.Array, spans: pa.Array) -> pa.Array:
        return find_unresolved_runs(likely, spans, match)

    def find_shared_spans(windows: pa.Array) -> pa.Array:
        return merged_spans(windows, match.min_shared)

    runs_with_matches = runs.select(*KEY, "likely").join(
        matched.hint("merge"), KEY, "left"
    )
    remaining = runs_with_matches.select(
        *KEY,
        sliced_udf(filter_unresolved, SPANS_SCHEMA)("likely", "spans").alias(
            "unsettled"
        ),
    )
    unresolved = Lookup(remaining.filter("size(unsettled) > 0"), *KEY)
    cross_doc_windows = unresolved.join(
        repeated_windows.filter("foreign").select(*KEY, "key", "start", "end")
    )
    overlaps_unresolved = F.exists(
        "unsettled",
        lambda run: (run["start"] < F.col("end")) & (F.col("start") < run["end"]),
    )
    keys = Lookup(
        cross_doc_windows.filter(overlaps_unresolved).select("key").distinct(), "key"
    )
    occurrences = keys.join(repeated_windows).select(
        "key", F.inline(F.array(F.struct(*KEY, "centre", "start", "end"), "first"))
    )
    windows = occurrences.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "end", "key")).alias("windows")
    )
    candidates = windows.filter(F.size("windows") >= match.min_shared)
    nearby = candidates.select(
        *KEY, sliced_udf(find_shared_spans, SPANS_SCHEMA)("windows").alias("nearby")
    ).filter("size(nearby) > 0")
    return nearby.join(unresolved.table.hint("merge"), KEY, "left")


def _make_window_mapper(match: PassageMatch) -> _OccurrenceMapper:
    def iter_compact_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_array_slices(batch["text"])
        ):
            for text_indices, fields in Shingles(chunk["text"], match).windows():
                yield pa.record_batch(
                    {name: chunk[name].take(text_indices) for name in KEY} | fields
                )

    return iter_compact_windows


def _find_later_occurrences(
    df: DataFrame, occurrence_mapper: _OccurrenceMapper, *position_cols: str
) -> DataFrame:
    """Return repeat occurrences of each `key`, with its `first` location and a cross-document flag, `foreign`.

    Hot keys found by sampling are salted and sorted per bucket; only each bucket's first occurrence is then aggregated.
    """
    location_cols = [*KEY, *position_cols]
    location = F.struct(*KEY, *position_cols)
    position_fields = ", ".join(f"{name}: int" for name in position_cols)
    row_dtype = np.dtype(
        [("key", "<i8"), ("doc", "<i8"), *((name, "<i4") for name in location_cols[1:])]
    )
    schema = f"struct<doc: long, variant: int, key: long, {position_fields}>"
    sample = materialize(
        sampled(df).mapInArrow(occurrence_mapper, schema).select("key"),
        HASH_WRITE_OPTIONS,
    )
    hot_keys, salt_counts = (
        np.array(sorted(find_hot_keys(sample, ["key"]).collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        n_tasks * _BUCKETS_PER_TASK,
        math.ceil(sample.count() / SAMPLE_FRACTION / _ROWS_PER_BUCKET),
    )

    def is_hot_key(keys: pa.Array | np.ndarray) -> np.ndarray:
        return np.asarray(pc.is_in(keys, pa.array(hot_keys)))

    def assign_buckets(occurrences: np.ndarray) -> np.ndarray:
        buckets = occurrences["key"] % n_buckets
        hot_indices = np.flatnonzero(is_hot_key(occurrences["key"]))
        # The salt spreads keys shared by many texts, repeated within one long text, or present in many copies of a text.
        salt = (
            occurrences["variant"][hot_indices].astype(np.int64)
            + occurrences[position_cols[0]][hot_indices]
            + TaskContext.get().partitionId()
        )
        buckets[hot_indices] = (
            buckets[hot_indices]
            + salt
            % salt_counts[np.searchsorted(hot_keys, occurrences["key"][hot_indices])]
        ) % n_buckets
        return buckets

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack_rows_by_bucket(
            occurrence_mapper(batches), row_dtype, assign_buckets
        )

    def add_first_occurrence(batch: pa.RecordBatch) -> pa.RecordBatch:
        occurrences = unpack_rows(batch["parcel"], row_dtype)
        keys = pa.array(occurrences["key"])
        key_codes = keys.dictionary_encode().indices.to_numpy()
        candidate_indices = np.flatnonzero(
            (np.bincount(key_codes) > 1)[key_codes] | is_hot_key(keys)
        )
        grouped, offsets = deduplicate_and_group(
            pa.record_batch(
                {name: occurrences[name][candidate_indices] for name in row_dtype.names}
            ),
            ["key"],
            location_cols,
        )
        first_indices = offsets[get_parent_indices(offsets)]
        is_first = first_indices == np.arange(len(grouped))
        first_locations = pa.StructArray.from_arrays(
            grouped.select(location_cols).take(first_indices).columns,
            location_cols,
            mask=pa.array(is_first),
        )
        return grouped.append_column("first", first_locations).filter(
            ~is_first | is_hot_key(grouped["key"])
        )

    location_fields = f"doc: long, variant: int, {position_fields}"
    output_schema = (
        f"struct<key: long, {location_fields}, first: struct<{location_fields}>>"
    )
    bucket_matches = materialize(
        map_groups(
            df.mapInArrow(pack_occurrences, PACKED_ROWS_SCHEMA),
            ["bucket"],
            add_first_occurrence,
            output_schema,
        ),
        HASH_WRITE_OPTIONS,
    )
    first_by_hot_key = (
        bucket_matches.filter("first IS NULL")
        .groupBy("key")
        .agg(F.min(location).alias("overall"))
    )
    resolved = bucket_matches.join(
        F.broadcast(first_by_hot_key), "key", "left"
    ).withColumn("first", F.coalesce("overall", "first"))
    is_cross_doc = F.struct(*KEY) != F.struct(*(f"first.{name}" for name in KEY))
    return resolved.filter(location != F.col("first")).withColumn(
        "foreign", is_cross_doc
    )


def _candidates(repeated_windows: DataFrame, match: PassageMatch) -> DataFrame:
    def join_intervals(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, offsets = deduplicate_and_group(batch, KEY, ["centre", "key"])
        runs = find_candidate_runs(
            to_list_array(windows.to_struct_array(), offsets), match
        )
        doc_keys = windows.select(KEY).take(offsets[:-1])
        return pa.record_batch(
            [*doc_keys.columns, *runs.flatten()], [*KEY, *runs.type.names]
        )

    runs = map_groups(
        repeated_windows.drop("overall"), KEY, join_intervals, _RUNS_SCHEMA
    )
    return runs.filter("size(suspect) + size(likely) + size(aligned) > 0")


def _verify_runs(runs: DataFrame, docs: DataFrame, match: PassageMatch) -> DataFrame:
    aligned = runs.select(*KEY, F.inline("aligned"))
    cells = F.expr(
        f"explode(sequence((start + shift) DIV {_CELL_SIZE}, (end + shift - 1) DIV {_CELL_SIZE}))"
    )
    segments = aligned.withColumn("cell", cells).withColumn(
        "origin", F.col("cell") * _CELL_SIZE - F.col("shift")
    )
    segments = segments.withColumn("start", F.greatest("start", "origin"))
    segments = segments.withColumn("end", F.least("end", F.col("origin") + _CELL_SIZE))
    source_cells = Lookup(_build_source_cells(segments, docs, match), "source", "cell")
    shingles = F.expr(
        f"substring(shingles, 4 * (start - origin) + 1, 4 * (end - start + {match.width - 1}))"
    )
    segment = F.struct(
        "start",
        "end",
        doc_id_from_key(F.col("source")).alias("source_id"),
        shingles.alias("shingles"),
    )
    comparisons = (
        source_cells.join(segments)
        .groupBy(*KEY)
        .agg(F.collect_list(segment).alias("compared"))
    )

    def verify_passages(
        texts: pa.Array, comparisons: pa.Array, suspect_runs: pa.Array
    ) -> pa.Array:
        return verify_candidate_runs(texts, comparisons, suspect_runs, match)

    candidates = _texts(runs.select(*KEY, "suspect"), docs).join(
        comparisons, KEY, "left"
    )
    verified = sliced_udf(verify_passages, _VERIFIED_SCHEMA)(
        "text", "compared", "suspect"
    )
    return candidates.select(*KEY, verified.alias("verified")).select(
        *KEY, "verified.*"
    )


def _build_source_cells(
    segments: DataFrame, docs: DataFrame, match: PassageMatch
) -> DataFrame:
    def extract_cell_shingles(texts: pa.Array, cells: pa.Array) -> pa.Array:
        shingles = Shingles(texts, match)
        cell_offsets = get_list_offsets(cells)
        word_offsets = shingles.words.bounds
        text_indices = get_parent_indices(cell_offsets)
        starts = word_offsets[text_indices] + cells.flatten().to_numpy() * _CELL_SIZE
        ends = np.minimum(
            starts + _CELL_SIZE, word_offsets[text_indices + 1] - match.min_words + 1
        )
        hashes, run_offsets = shingles.of_passages(starts, ends)
        return to_list_array(
            to_struct_array(
                cell=cells.flatten(),
                shingles=to_binary_array(hashes, run_offsets * hashes.itemsize),
            ),
            cell_offsets,
        )

    required_cells = (
        segments.select("source.*", "cell")
        .groupBy(*KEY)
        .agg(F.collect_set("cell").alias("cells"))
    )
    cells = sliced_udf(
        extract_cell_shingles, "array<struct<cell: long, shingles: binary>>"
    )("text", "cells")
    sources = _texts(required_cells, docs).select(
        F.struct(*KEY).alias("source"), cells.alias("cells")
    )
    return sources.select("source", F.inline("cells"))


def _texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's `text` onto `df`, deduplicating by document key."""
    return (
        Lookup(df, *KEY)
        .join(with_doc_key(docs).select(*KEY, "text"))
        .dropDuplicates(KEY)
    )
