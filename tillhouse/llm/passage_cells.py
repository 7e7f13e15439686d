"""Exact passage similarity search over cells, which are short runs of consecutive passages.

Candidates are generated by prefix filtering: similar passages differ in only a few shingles, so probing a passage's
rarest few finds every possible source. Around widely duplicated text, the rarest shingles are unique to each document,
which avoids an all-pairs comparison of the copies. When a passage does have many candidates, they are checked earliest
first, stopping at the first match. Candidates that differ only in rare shingles are equivalent for that passage, so
only the first of each equivalence class is checked, and the comparisons are batched.

Similar passages must also be aligned, with at least one shingle at the same position in both. Otherwise a copy would
match its source shifted by a few words, and the adjacent words would be removed along with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    deduplicate_and_group,
    to_list_array,
    map_groups,
    get_parent_indices,
    expand_ranges,
    sliced_udf,
    iter_array_slices,
    to_struct_array,
)
from tillhouse.llm.compact_windows import PassageMatch, Shingles
from tillhouse.llm.documents import KEY, doc_id_from_key
from tillhouse.llm.simhash import replicate_to_tiles
from tillhouse.operators.lookup import Lookup, sampled
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.sources.scratch import HASH_WRITE_OPTIONS, keeps_only_result, materialize

# Approximate number of candidates sampled per shingle in the first pass. Only unmatched passages are checked further.
FIRST_TRIES = 8

# Further candidates are checked in rounds, earliest first. The rank limit grows by this factor after each round.
_FIRST_WAVE = 32
_ROUND_GROWTH_FACTOR = 8

# Approximate upper bound on the number of query cells, and of candidate cells, per tile after the first round.
_CELLS_PER_TILE = 256

# Cell pairs are small but expensive to compare, so tasks are sized by pair count.
_PAIRS_PER_TASK = 2000

# Maximum passages per cell, so that a set of passages fits in a 64-bit mask.
_PASSAGES = 64

_POSITION_COLUMNS = [*KEY, "start"]
_BUCKET_KEYS = ["shingle", "size"]
_CELLS_SCHEMA = "array<struct<start: int, open: long, shingles: binary, sizes: binary>>"
_CELL_SHINGLES_SCHEMA = (
    "doc long, variant int, start int, at int, shingle long, size int, passages long"
)
_PROBES_SCHEMA = "doc long, variant int, start int, shingle long, count long, largest int, passages long"
_PASSAGE_CLASSES_SCHEMA = "doc long, variant int, start int, passage int, kind long"
_MATCHES_SCHEMA = "doc long, variant int, start int, source struct<doc: long, variant: int, start: int>, similar long"


def split_into_cells(df: DataFrame, match: PassageMatch) -> DataFrame:
    """Split the `nearby` passages of each `text` into cells, flagging the `unsettled` ones in the `open` bitmask.

    For each entry in `shingles`, `sizes` holds the minimum distinct shingle count among the passages that contain it.
    Both columns are packed as binary, which is much faster to store and shuffle than arrays.
    """

    def build_cells(
        texts: pa.Array, nearby: pa.Array, unresolved: pa.Array
    ) -> pa.Array:
        shingles = Shingles(texts, match)
        words = shingles.words
        span_starts, span_ends = words.located(nearby)
        cell_counts = -((span_starts - span_ends) // _PASSAGES)
        span_idx = get_parent_indices(sizes_to_offsets(cell_counts))
        starts = (
            span_starts[span_idx]
            + expand_ranges(np.zeros_like(cell_counts), cell_counts) * _PASSAGES
        )
        ends = np.minimum(starts + _PASSAGES, span_ends[span_idx])
        is_unresolved = np.zeros(words.bounds[-1] + _PASSAGES, bool)
        is_unresolved[expand_ranges(*words.located(unresolved))] = True
        passages = starts[:, None] + np.arange(_PASSAGES)
        masks = np.packbits(
            is_unresolved[passages] & (passages < ends[:, None]), bitorder="little"
        ).view("<i8")

        shingle_ends = ends + match.width - 1
        text_idx = words.text_of(starts)
        hashes = shingles.hashes[expand_ranges(starts, shingle_ends)].view(np.int64)
        offsets = sizes_to_offsets(shingle_ends - starts)
        sizes = np.full(len(hashes), match.width, np.int32)
        for start, end in pairwise(offsets):
            if len(set(hashes[start:end].tolist())) < end - start:
                vocabulary, shingle_ids = np.unique(
                    hashes[start:end], return_inverse=True
                )
                membership = _membership_matrix(
                    sliding_window_view(shingle_ids, match.width), len(vocabulary)
                )
                sizes[start:end] = np.where(
                    membership, membership.sum(axis=1)[:, None], match.width
                ).min(axis=0)[shingle_ids]
        packed_fields = {
            "shingles": to_binary_array(hashes, offsets * 8),
            "sizes": to_binary_array(sizes, offsets * 4),
        }
        cells = to_struct_array(
            start=starts - words.bounds[text_idx], open=masks, **packed_fields
        )
        return to_list_array(
            cells, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    cells_by_doc = df.select(
        *KEY,
        sliced_udf(build_cells, _CELLS_SCHEMA)("text", "nearby", "unsettled").alias(
            "cells"
        ),
    )
    return cells_by_doc.select(*KEY, F.inline("cells"))


def find_similar_spans(cells: DataFrame, match: PassageMatch) -> DataFrame:
    """Return `start`, `end` and a `source_id` for each unresolved passage similar to one in an earlier document."""
    cells = _deduplicate_cells(cells)
    shared = _shared_shingle_stats(cells, match)
    probes = _build_probes(cells, shared, match)
    probed_shingles = Lookup(probes.select("shingle", "count").distinct(), "shingle")
    postings = probed_shingles.join(
        _explode_shingles(cells, match),
        sample=lambda: _explode_shingles(sampled(cells), match),
    )
    postings = materialize(
        postings.select(
            *_BUCKET_KEYS, "count", F.struct(*_POSITION_COLUMNS).alias("source")
        ),
        HASH_WRITE_OPTIONS,
    )

    # Sample with one hash per source cell, so the probes of a query cell mostly hit the same candidates.
    sample_hash = F.pmod(F.xxhash64("source"), F.lit(1 << 40)) / (1 << 40)
    candidates = probes.join(
        postings.filter(sample_hash * F.col("count") < FIRST_TRIES).hint("merge"),
        "shingle",
    )
    initial_matches = _verify_candidates(
        candidates.filter("size <= largest").withColumn(
            "passages", F.lit(-1).cast("long")
        ),
        cells,
        match,
    )

    resolved = Lookup(
        initial_matches.groupBy(*_POSITION_COLUMNS).agg(
            F.bit_or("similar").alias("settled")
        ),
        *_POSITION_COLUMNS,
    )
    frequent_probes = resolved.join(probes.filter(F.col("count") > FIRST_TRIES), "left")
    unresolved = materialize(_filter_unresolved(frequent_probes))
    matches = reduce(
        DataFrame.union,
        _find_matches_in_rounds(unresolved, postings, cells, shared, match),
        initial_matches,
    )

    offsets_expr = f"explode(filter(sequence(0, {_PASSAGES - 1}), bit -> bit_get(similar, bit) = 1)) AS offset"
    passages = matches.selectExpr("*", offsets_expr).withColumn(
        "start", F.expr("start + offset")
    )
    earliest_matches = passages.groupBy(*_POSITION_COLUMNS).agg(
        F.min("source").alias("source")
    )
    end = F.col("start") + match.min_words
    return earliest_matches.select(
        *_POSITION_COLUMNS,
        end.alias("end"),
        doc_id_from_key(F.col("source")).alias("source_id"),
    )


@keeps_only_result
def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Drop exact duplicates of cells in earlier documents. They have no unresolved passages and add no new sources."""
    hashed = materialize(
        cells.withColumn("digest", F.xxhash64("shingles")), HASH_WRITE_OPTIONS
    )
    doc_key = F.struct(*KEY)
    digest_stats = hashed.groupBy("digest").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("copies")
    )
    with_first_doc = Lookup(
        digest_stats.filter("copies > 1").drop("copies"), "digest"
    ).join(hashed, "left")
    return materialize(
        with_first_doc.filter(doc_key == F.coalesce("first", doc_key)).select(
            *cells.columns
        ),
        HASH_WRITE_OPTIONS,
    )


def _explode_shingles(cells: DataFrame, match: PassageMatch) -> DataFrame:
    """Return one row per `shingle` occurrence, with its `size` and a mask of the unresolved `passages` covering it."""
    passage_ranges = (
        range(max(pos - match.width + 1, 0), min(pos + 1, _PASSAGES))
        for pos in range(_PASSAGES + match.width)
    )
    coverage_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in passage_ranges], np.uint64
    ).view(np.int64)

    def unpack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_array_slices(batch["shingles"])
        ):
            shingles, offsets = _unpack_binary(chunk["shingles"], np.int64)
            cell_idx = get_parent_indices(offsets)
            positions = (np.arange(len(cell_idx)) - offsets[cell_idx]).astype(np.int32)
            passage_masks = (
                chunk["open"].to_numpy()[cell_idx] & coverage_masks[positions]
            )
            columns = {
                "at": positions,
                "shingle": shingles,
                "size": _unpack_binary(chunk["sizes"], np.int32)[0],
                "passages": passage_masks,
            }
            yield pa.record_batch(
                {name: chunk[name].take(cell_idx) for name in _POSITION_COLUMNS}
                | columns
            )

    return cells.mapInArrow(unpack_cells, _CELL_SHINGLES_SCHEMA)


def _shared_shingle_stats(cells: DataFrame, match: PassageMatch) -> Lookup:
    """Return the `count`, `smallest` size and `earliest` document of each repeated `shingle` in unresolved passages."""
    stats = (
        _explode_shingles(cells, match)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("count"),
            F.min("size").alias("smallest"),
            F.min("doc").alias("earliest"),
            F.bool_or(F.col("passages") != 0).alias("asked"),
        )
    )
    return Lookup(stats.filter("count > 1 AND asked").drop("asked"), "shingle")


@keeps_only_result
def _build_probes(cells: DataFrame, shared: Lookup, match: PassageMatch) -> DataFrame:
    """Select each cell's rarest shingles as prefix-filter probes, with their occurrence `count`.

    Every source of the cell's unresolved `passages` contains at least one probe `shingle`. A source that lacks a
    passage's rarer shingles can only match if it has at most `largest` distinct shingles.
    """

    def select_prefix_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, offsets = deduplicate_and_group(
            batch, _POSITION_COLUMNS, ["count", "shingle", "passages"]
        )
        cell_idx = get_parent_indices(offsets)
        shingles = rows["shingle"].to_numpy()
        distinct_idx = np.flatnonzero(
            np.append(True, (np.diff(cell_idx) != 0) | (np.diff(shingles) != 0))
        )
        passage_idx, row_idx = np.nonzero(
            _unpack_bitmasks(
                np.bitwise_or.reduceat(rows["passages"].to_numpy(), distinct_idx)
            ).T
        )
        row_idx = distinct_idx[row_idx]
        passage_offsets = np.flatnonzero(
            np.diff(cell_idx[row_idx] * _PASSAGES + passage_idx, prepend=-1, append=-1)
        )
        group_idx = get_parent_indices(passage_offsets)
        size = np.diff(passage_offsets)[group_idx]
        max_overlap = passage_offsets[group_idx + 1] - np.arange(len(row_idx))
        slack = max_overlap / match.min_similarity - size + 1e-6
        max_size = np.minimum(max_overlap + slack, match.width).astype(np.int64)
        can_match = (slack >= 0) & (max_size >= rows["smallest"].to_numpy()[row_idx])
        probes, probe_idx = np.unique(
            row_idx[can_match] << 32 | max_size[can_match], return_inverse=True
        )
        passage_masks = np.zeros(len(probes), np.int64)
        np.bitwise_or.at(passage_masks, probe_idx, 1 << passage_idx[can_match])
        probe_rows = rows.drop_columns("passages").take(probes >> 32)
        return probe_rows.append_column(
            "largest", probes.astype(np.int32)
        ).append_column("passages", passage_masks)

    def get_query_shingles(df: DataFrame) -> DataFrame:
        return _explode_shingles(df.filter("open <> 0"), match).filter("passages <> 0")

    with_stats = shared.join(
        get_query_shingles(cells), "left", lambda: get_query_shingles(sampled(cells))
    ).selectExpr(
        *_POSITION_COLUMNS,
        "shingle",
        "passages",
        "coalesce(count, 1) AS count",
        f"if(earliest <= doc, smallest, {match.width + 1}) AS smallest",
    )
    return map_groups(
        with_stats, _POSITION_COLUMNS, select_prefix_shingles, _PROBES_SCHEMA
    )


def _find_matches_in_rounds(
    probes: DataFrame,
    postings: DataFrame,
    cells: DataFrame,
    shared: Lookup,
    match: PassageMatch,
) -> list[DataFrame]:
    """Return the matches from each round, which together include the earliest source of each probed passage.

    A passage stops scanning a bucket once the next candidate is no earlier than the passage itself or a source it has
    already matched. Its cost therefore scales with the number of equivalence classes before its first source,
    regardless of how many come after it.
    """
    if probes.isEmpty():
        return []
    size_limits = Lookup(
        probes.groupBy("shingle").agg(F.max("largest").alias("largest")), "shingle"
    )
    candidates = materialize(
        size_limits.join(postings)
        .filter("size <= largest")
        .select(*_BUCKET_KEYS, "source")
        .distinct()
    )
    cell_keys = (
        candidates.select("source.*")
        .union(probes.select(*_POSITION_COLUMNS))
        .distinct()
    )
    cells = materialize(
        Lookup(cell_keys, *_POSITION_COLUMNS).join(cells, "semi"), HASH_WRITE_OPTIONS
    )
    representatives = materialize(
        _find_representative_sources(cells, shared, match).join(candidates)
    )
    ranked = materialize(
        OrderedGroups.of(representatives, _BUCKET_KEYS, ["source"])
        .with_row_number("rank")
        .rows
    )
    doc_key = F.struct(*KEY)
    last_rank = 0
    round_matches = []
    first_candidates = Lookup(ranked.filter("rank = 1"), "shingle").join(probes)
    pending = first_candidates.filter(
        F.expr("size <= largest") & (_source_document_key() < doc_key)
    )
    pending = pending.groupBy(*_POSITION_COLUMNS, *_BUCKET_KEYS).agg(
        F.bit_or("passages").alias("passages")
    )
    while not (
        pending := materialize(
            pending.select(*_POSITION_COLUMNS, *_BUCKET_KEYS, "passages")
        )
    ).isEmpty():
        max_rank = max(last_rank * _ROUND_GROWTH_FACTOR, _FIRST_WAVE)
        round_candidates = ranked.filter(F.col("rank").between(last_rank + 1, max_rank))
        if last_rank:
            round_matches.append(
                _find_matches_in_tiles(pending, round_candidates, cells, match)
            )
        else:
            round_matches.append(
                _verify_candidates(
                    Lookup(round_candidates, *_BUCKET_KEYS).join(pending), cells, match
                )
            )
        matches = reduce(DataFrame.union, round_matches).select(
            *_POSITION_COLUMNS, "similar", _source_document_key().alias("found")
        )
        next_candidates = Lookup(
            ranked.filter(F.col("rank") == max_rank + 1), *_BUCKET_KEYS
        ).join(pending)
        remaining = next_candidates.filter(_source_document_key() < doc_key).join(
            matches, _POSITION_COLUMNS, "left"
        )
        resolved_mask = F.bit_or(
            F.when(
                F.col("found") <= _source_document_key(), F.col("similar")
            ).otherwise(0)
        )
        pending = _filter_unresolved(
            remaining.groupBy(*pending.columns).agg(resolved_mask.alias("settled"))
        )
        last_rank = max_rank
    return round_matches


@keeps_only_result
def _find_representative_sources(
    cells: DataFrame, shared: Lookup, match: PassageMatch
) -> Lookup:
    """Return each `source` cell with a `novel` bitmask of the passages that are first in their equivalence class.

    Only these can be the earliest source of a passage that is still unresolved. Such a passage has already failed to
    match every candidate for its rare shingles, so only frequent shingles can link it to a source. Passages are
    equivalent if they have the same frequent shingles at the same positions and the same distinct shingle count.
    """
    weights = np.random.default_rng(0).integers(
        1 << 64, size=match.width, dtype=np.uint64
    ) | np.uint64(1)

    def classify_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, offsets = deduplicate_and_group(batch, _POSITION_COLUMNS, ["at"])
        starts = expand_ranges(offsets[:-1], offsets[1:] - match.width + 1)
        shingles = rows["shingle"].to_numpy().view(np.uint64)
        frequent = np.where(
            np.asarray(rows["count"].is_valid()), shingles, np.uint64(0)
        )
        windows, masked_windows = (
            sliding_window_view(hashes, match.width)[starts]
            for hashes in (shingles, frequent)
        )
        sizes = _count_distinct_shingles(windows)
        max_overlap = _count_distinct_shingles(masked_windows) - (
            masked_windows != windows
        ).any(axis=1)
        eligible_idx = np.flatnonzero(
            max_overlap >= match.min_similarity * sizes - 1e-9
        )
        class_ids, first_idx = np.unique(
            (masked_windows[eligible_idx] @ weights).view(np.int64)
            ^ sizes[eligible_idx],
            return_index=True,
        )
        first_rows = rows.select([*_POSITION_COLUMNS, "at"]).take(
            starts[eligible_idx[first_idx]]
        )
        return first_rows.rename_columns([*_POSITION_COLUMNS, "passage"]).append_column(
            "kind", class_ids
        )

    frequent_shingles = shared.reduced_to(
        shared.table.filter(F.col("count") > FIRST_TRIES).select("shingle", "count"),
        "shingle",
    )
    cell_shingles = frequent_shingles.join(
        _explode_shingles(cells, match).select(*_POSITION_COLUMNS, "at", "shingle"),
        "left",
    )
    classes = map_groups(
        cell_shingles, _POSITION_COLUMNS, classify_passages, _PASSAGE_CLASSES_SCHEMA
    ).groupBy("kind")
    representatives = classes.agg(
        F.min(F.struct(F.struct(*_POSITION_COLUMNS).alias("source"), "passage")).alias(
            "first"
        )
    ).select("first.*")
    return Lookup(
        representatives.groupBy("source").agg(
            F.expr("bit_or(shiftleft(1L, passage)) AS novel")
        ),
        "source",
    )


@keeps_only_result
def _find_matches_in_tiles(
    waiting: DataFrame, wave: DataFrame, cells: DataFrame, match: PassageMatch
) -> DataFrame:
    """Match the pending query cells (`waiting`) against one round of candidates (`wave`).

    Each matched passage is flagged in the `similar` bitmask of its earliest `source` in each tile. A bucket's query
    cells are partitioned across grid rows and its candidates across grid columns, so pairs are never materialized.
    """

    def compare_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, tile_offsets = deduplicate_and_group(
            batch, [*_BUCKET_KEYS, "tile"], ["asks", *_POSITION_COLUMNS]
        )
        shingles, cell_offsets = _unpack_binary(rows["shingles"], np.int64)
        windows = sliding_window_view(shingles, match.width)
        is_query = rows["asks"].to_numpy()
        bits = _unpack_bitmasks(rows["passages"].to_numpy())
        matches = [np.empty((3, 0), np.int64)]
        doc_rank = np.unique(
            np.stack([rows[name].to_numpy() for name in KEY]),
            axis=1,
            return_inverse=True,
        )[1].ravel()
        for start, end in pairwise(tile_offsets):
            query_start = end - is_query[start:end].sum()
            candidate_cells, offset = np.nonzero(bits[start:query_start])
            candidate_cells = candidate_cells + start
            source_passages = windows[cell_offsets[candidate_cells] + offset]
            sizes = _count_distinct_shingles(source_passages)
            for cell in range(query_start, end):
                query_idx = np.flatnonzero(bits[cell])
                earlier = slice(
                    np.searchsorted(doc_rank[candidate_cells], doc_rank[cell])
                )
                matched_idx, source_idx = _find_similar_pairs(
                    windows[cell_offsets[cell] + query_idx],
                    source_passages[earlier],
                    sizes[earlier],
                    match,
                )
                matched_idx, earliest_idx = np.unique(matched_idx, return_index=True)
                source_cells, inverse = np.unique(
                    candidate_cells[source_idx[earliest_idx]], return_inverse=True
                )
                match_masks = np.zeros(len(source_cells), np.int64)
                np.bitwise_or.at(match_masks, inverse, 1 << query_idx[matched_idx])
                matches.append(
                    np.stack(
                        [np.full(len(source_cells), cell), source_cells, match_masks]
                    )
                )
        query_cells, source_cells, match_masks = np.concatenate(matches, axis=1)
        cell_keys = rows.select(_POSITION_COLUMNS)
        pairs = cell_keys.take(query_cells).append_column(
            "source", cell_keys.take(source_cells).to_struct_array()
        )
        return pairs.append_column("similar", match_masks)

    combined = waiting.selectExpr(
        *_BUCKET_KEYS, *_POSITION_COLUMNS, "passages", "1 AS asks"
    ).union(wave.selectExpr(*_BUCKET_KEYS, "source.*", "novel", "0"))
    grids = combined.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count_if(F.expr("asks = 0")) / _CELLS_PER_TILE).alias("across"),
        F.ceil(F.sum("asks") / _CELLS_PER_TILE).alias("down"),
    )
    with_grid = Lookup(grids.filter("across > 0 AND down > 0"), *_BUCKET_KEYS).join(
        combined
    )
    with_shingles = with_grid.join(
        cells.select(*_POSITION_COLUMNS, "shingles").hint("merge"), _POSITION_COLUMNS
    )
    tiles = replicate_to_tiles(
        with_shingles,
        F.struct(*_POSITION_COLUMNS),
        F.col("across"),
        F.col("down"),
        F.expr("asks = 1"),
    )
    return map_groups(
        tiles.drop("across", "down"),
        [*_BUCKET_KEYS, "tile"],
        compare_tiles,
        _MATCHES_SCHEMA,
    )


def _filter_unresolved(probes: DataFrame) -> DataFrame:
    return probes.withColumn(
        "passages", F.expr("passages & ~coalesce(settled, 0)")
    ).filter("passages <> 0")


def _source_document_key() -> Column:
    return F.struct(*(f"source.{name}" for name in KEY))


@keeps_only_result
def _verify_candidates(
    met: DataFrame, cells: DataFrame, match: PassageMatch
) -> DataFrame:
    """Verify the candidate cell pairs in `met` whose `source` is in an earlier document.

    Return each matching pair with a `similar` bitmask of the unresolved `passages` that match the source.
    """
    window_idx = np.arange(_PASSAGES)[:, None] + np.arange(match.width)

    def compare_cells(
        query_shingles: pa.Array, source_shingles: pa.Array, masks: pa.Array
    ) -> pa.Array:
        is_similar = np.zeros((len(query_shingles), _PASSAGES), bool)
        for row, (query, source, bits) in enumerate(
            zip(
                _split_shingle_arrays(query_shingles),
                _split_shingle_arrays(source_shingles),
                _unpack_bitmasks(masks.to_numpy()),
            )
        ):
            vocabulary, shingle_ids = np.unique(
                np.concatenate([query, source]), return_inverse=True
            )
            query_idx = np.flatnonzero(bits)
            query, source = (
                shingle_ids[window_idx[query_idx]],
                shingle_ids[len(query) :][window_idx[: len(source) - match.width + 1]],
            )
            query_matrix, source_matrix = (
                _membership_matrix(side, len(vocabulary)).astype(np.float32)
                for side in (query, source)
            )
            intersection = (query_matrix @ source_matrix.T).astype(np.float64)
            union = (
                query_matrix.sum(axis=1)[:, None]
                + source_matrix.sum(axis=1)
                - intersection
            )
            matched_idx, source_idx = np.nonzero(
                intersection >= match.min_similarity * union - 1e-9
            )
            is_similar[
                row,
                query_idx[
                    matched_idx[(query[matched_idx] == source[source_idx]).any(axis=1)]
                ],
            ] = True
        return pa.array(np.packbits(is_similar, bitorder="little").view("<i8"))

    earlier_candidates = met.filter(_source_document_key() < F.struct(*KEY))
    pairs = materialize(
        earlier_candidates.groupBy(*_POSITION_COLUMNS, "source").agg(
            F.bit_or("passages").alias("passages")
        )
    )
    num_partitions = max(math.ceil(pairs.count() / _PAIRS_PER_TASK), 1)
    cell_keys = (
        pairs.select(F.inline(F.array(F.struct(*_POSITION_COLUMNS), "source")))
        .distinct()
        .coalesce(num_partitions)
    )
    required_cells = Lookup(cell_keys, *_POSITION_COLUMNS).join(cells, "semi")
    sources = required_cells.select(
        F.struct(*_POSITION_COLUMNS).alias("source"), F.col("shingles").alias("theirs")
    )
    with_shingles = (
        pairs.join(sources.hint("merge"), "source")
        .join(required_cells.hint("merge"), _POSITION_COLUMNS)
        .coalesce(num_partitions)
    )
    match_mask = sliced_udf(compare_cells, "long")(
        "shingles", "theirs", F.expr("open & passages")
    )
    return with_shingles.select(
        *_POSITION_COLUMNS, "source", match_mask.alias("similar")
    ).filter("similar <> 0")


def _find_similar_pairs(
    queries: np.ndarray,
    sources: np.ndarray,
    source_sizes: np.ndarray,
    match: PassageMatch,
) -> np.ndarray:
    """Return the sorted (query, source) indices of aligned passage pairs that meet the Jaccard similarity threshold.

    `source_sizes` holds the distinct shingle count of each source passage.
    """
    vocabulary = np.unique(queries)
    encoded_queries = np.searchsorted(vocabulary, queries).astype(
        np.min_scalar_type(len(vocabulary))
    )
    shingle_ids = pc.index_in(sources.ravel(), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    encoded_sources = (
        shingle_ids.to_numpy().astype(encoded_queries.dtype).reshape(sources.shape)
    )
    query_matrix, source_matrix = (
        _membership_matrix(side, len(vocabulary) + 1).astype(np.float32)
        for side in (encoded_queries, encoded_sources)
    )
    intersection = (query_matrix @ source_matrix.T).astype(np.float64)
    union = query_matrix.sum(axis=1)[:, None] + source_sizes - intersection
    pairs = np.stack(np.nonzero(intersection >= match.min_similarity * union - 1e-9))
    return pairs[
        :, (encoded_queries[pairs[0]] == encoded_sources[pairs[1]]).any(axis=1)
    ]


def _count_distinct_shingles(passages: np.ndarray) -> np.ndarray:
    """Count the distinct shingles in each passage."""
    return 1 + np.count_nonzero(np.diff(np.sort(passages, axis=1), axis=1), axis=1)


def _membership_matrix(passages: np.ndarray, num_shingles: int) -> np.ndarray:
    """Build a boolean passage-by-shingle matrix from passages encoded as shingle ids."""
    membership = np.zeros((len(passages), num_shingles), bool)
    membership[np.arange(len(passages))[:, None], passages] = True
    return membership


def _unpack_binary(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _split_shingle_arrays(shingles: pa.Array) -> list[np.ndarray]:
    values, offsets = _unpack_binary(shingles, np.int64)
    return [values[start:end] for start, end in pairwise(offsets)]


def _unpack_bitmasks(masks: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(masks.view(np.uint8), bitorder="little")
        .reshape(-1, _PASSAGES)
        .view(bool)
    )
