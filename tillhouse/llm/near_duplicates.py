"""Near-duplicate document detection using SimHash and the generalised pigeonhole search in `tillhouse.llm.pigeonhole`.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Skewed buckets are split into tiles,
and each task emits a spanning forest of its matches instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sizes_to_offsets,
    limit_arrow_batch_size,
    get_list_offsets,
    to_list_array,
    get_parent_indices,
    expand_ranges,
    broadcast_with_code,
    sliced_udf,
)
from tillhouse.llm.documents import (
    KEY,
    corpus_job,
    doc_id_from_key,
    with_doc_key,
    unpack_columns,
)
from tillhouse.llm.pigeonhole import (
    BITS,
    ProbePlanner,
    bit_cooccurrence,
    count_histogram_bins,
    iter_histogram_bins,
    partition_correlated_bits,
    part_count,
    find_spanning_edges,
)
from tillhouse.llm.simhash import replicate_to_tiles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookup import Lookup
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Approximate upper bound on the number of probes, and of index entries, compared in one tile.
FINGERPRINTS_PER_TILE = 4096

_SEED = 42
_QUERIES_PER_BATCH = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint` (hex), `component_id`, `group_size` and `is_first`.

    Two documents match if the Hamming distance between their fingerprints is at most `max_bits`. `component_id` is the
    smallest id in the document's connected component. The fingerprint covers all word shingles, after lowercasing A-Z
    and splitting on ASCII whitespace. A text with fewer than `shingle_words` words is a single shingle. A null or blank
    text has fingerprint zero and is matched like any other. Duplicate rows are reported once. See
    `tillhouse.llm.documents` for how null ids and empty tables are handled. Other columns are ignored.
    """
    return _group_documents(docs, shingle_words, max_bits).select(
        doc_id_from_key(),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        doc_id_from_key(F.col("first")).alias("component_id"),
        "group_size",
        (F.struct(*KEY) == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, with its columns unchanged.

    If that document has duplicate rows, an arbitrary one is kept.
    """
    groups = _group_documents(docs, shingle_words, max_bits).withColumn(
        "is_first", F.struct(*KEY) == F.col("first")
    )
    duplicates = Lookup(
        groups.filter("NOT is_first OR count > 1").select(*KEY, "is_first"), *KEY
    )
    # Only retained documents that have duplicate rows need to be shuffled for deduplication.
    repeated_rows = duplicates.reduced_to(
        duplicates.table.filter("is_first"), *KEY
    ).join(with_doc_key(docs), "semi")
    return unpack_columns(
        duplicates.join(with_doc_key(docs), "anti").unionByName(
            repeated_rows.dropDuplicates(KEY)
        )
    )


@corpus_job
def _group_documents(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each document's `fingerprint` and row `count`, with its group's `first` document and `group_size`."""
    if shingle_words < 1 or not 0 <= max_bits <= 16:
        raise ValueError("shingle_words must be positive, and max_bits from 0 to 16")

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(compute_simhashes(texts, shingle_words))

    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = sliced_udf(fingerprint_texts, "bigint")("text").alias("fingerprint")
    fingerprints = materialize(
        with_doc_key(docs)
        .select(*KEY, fingerprint)
        .groupBy(*KEY, "fingerprint")
        .count()
    )
    roots = find_fingerprint_components(
        fingerprints.select("fingerprint"), max_bits
    ).withColumnRenamed("node", "fingerprint")
    grouped = (
        Lookup(roots, "fingerprint")
        .join(fingerprints, "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    group_stats = grouped.groupBy("root").agg(
        F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("group_size")
    )
    return (
        Lookup(group_stats.filter("group_size > 1"), "root")
        .join(grouped, "left")
        .select(
            *KEY,
            "fingerprint",
            "count",
            F.coalesce("first", F.struct(*KEY)).alias("first"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash of each text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's space-joined shingles.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).cast(pa.binary())
    offsets = sizes_to_offsets(is_word)[get_list_offsets(tokens)]
    widths = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.diff(offsets) - np.maximum(widths - 1, 0)
    starts = expand_ranges(offsets[:-1], offsets[:-1] + shingle_counts)
    widths = np.repeat(widths, shingle_counts)
    shingles = pc.binary_join(
        to_list_array(
            words.take(expand_ranges(starts, starts + widths)), sizes_to_offsets(widths)
        ),
        b" ",
    )
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    bit_counts = _count_set_bits(
        np.fromiter(hashes, "<u8", len(shingles)), sizes_to_offsets(shingle_counts)
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    ).view("<i8")[:, 0]


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how many hashes have each bit set, for each segment delimited by `offsets`.

    Hashes are summed in chunks of at most 255, so each byte of a sum can count one bit position without overflowing.
    """
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    packed_sums = [
        np.add.reduceat(hashes >> bit & 0x0101_0101_0101_0101, chunk_offsets[:-1])
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [sums.view(np.uint8) for sums in packed_sums], axis=1
    ).reshape(-1, BITS)
    cumulative_counts = np.pad(chunk_counts, [(1, 0), (0, 0)]).cumsum(
        axis=0, dtype=np.int64
    )
    return np.diff(cumulative_counts[np.searchsorted(chunk_offsets, offsets)], axis=0)


def find_fingerprint_components(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Map each long in `fingerprint` (as `node`) to the smallest fingerprint it is connected to (`root`), if any."""
    observation = Observation()
    distinct_df = materialize(
        fingerprints.distinct().observe(observation, F.count("*").alias("total"))
    )
    if not (total := observation.get["total"]):
        return distinct_df.selectExpr("fingerprint AS node", "fingerprint AS root")
    cooccurrence = _sum_counts(
        distinct_df, lambda values: bit_cooccurrence(values).ravel(), BITS * BITS
    )
    parts = partition_correlated_bits(
        cooccurrence.reshape(BITS, BITS), total, part_count(total, max_bits)
    )
    num_bins = count_histogram_bins(parts)

    def compute_histogram(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.concatenate([bins for _, bins in iter_histogram_bins(values, parts)]),
            minlength=num_bins,
        )

    planner = ProbePlanner(
        parts, _sum_counts(distinct_df, compute_histogram, num_bins), max_bits
    )
    return connected_components(
        _find_similar_pairs(
            _split_buckets_into_tiles(_build_entries_and_probes(distinct_df, planner)),
            max_bits,
        )
    )


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting count vectors of length `size`."""

    def count_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        fingerprints.mapInArrow(count_fingerprints, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    table = totals.toArrow()
    counts = np.zeros(size, np.int64)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def _build_entries_and_probes(
    fingerprints: DataFrame, planner: ProbePlanner
) -> DataFrame:
    broadcast_planner = broadcast_with_code(fingerprints.sparkSession, planner)

    def make_batch(
        buckets: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "bucket": buckets,
                "fingerprint": values,
                "is_probe": np.full(len(values), is_probe),
            }
        )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                values = batch["fingerprint"].to_numpy()[
                    start : start + _QUERIES_PER_BATCH
                ]
                yield from (
                    make_batch(values & mask, values, False)
                    for mask in broadcast_planner.value.masks
                )
                yield from (
                    make_batch(buckets, queries, True)
                    for buckets, queries in broadcast_planner.value.probes(values)
                )

    return fingerprints.mapInArrow(
        index_and_probe, "bucket long, fingerprint long, is_probe boolean"
    )


def _split_buckets_into_tiles(df: DataFrame) -> DataFrame:
    """Collect the `probes` and `entries` to compare in each tile. Only oversized buckets span multiple tiles."""
    is_probe = F.col("is_probe")
    grid_rows, grid_cols = (
        F.floor(F.count_if(side) / FINGERPRINTS_PER_TILE) + 1
        for side in (is_probe, ~is_probe)
    )
    grids = (
        df.groupBy("bucket")
        .agg(grid_rows.alias("down"), grid_cols.alias("across"))
        .filter("down * across > 1")
    )
    with_grid = Lookup(grids, "bucket").join(df, "left").fillna(1, ["down", "across"])
    replicated = replicate_to_tiles(
        with_grid, F.col("fingerprint"), F.col("across"), F.col("down"), is_probe
    )
    tiles = replicated.groupBy("bucket", "tile").agg(
        F.collect_list(F.when(is_probe, F.col("fingerprint"))).alias("probes"),
        F.collect_list(F.when(~is_probe, F.col("fingerprint"))).alias("entries"),
    )
    return tiles.filter("size(probes) > 0 AND size(entries) > 0").select(
        "probes", "entries"
    )


def _find_similar_pairs(tiles: DataFrame, max_bits: int) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, entries = (
                batch[side].flatten().to_numpy() for side in ("probes", "entries")
            )
            tile_idx = get_parent_indices(get_list_offsets(batch["probes"]))
            entry_offsets = get_list_offsets(batch["entries"])
            src, dst = find_spanning_edges(
                probes,
                entry_offsets[tile_idx],
                entry_offsets[tile_idx + 1],
                entries,
                max_bits,
            )
            yield pa.record_batch({"one": src, "other": dst})

    return tiles.mapInArrow(verify_candidates, "one long, other long")
