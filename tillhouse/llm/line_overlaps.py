"""Count the shingles each line shares with lines of similar length, without shuffling one row per shingle.

The shingle hash, line length and line id are packed into one long, and each bucket is shuffled as an array. Sorting the
array makes lines with the same shingle adjacent. Most shingles occur in one line; only the rest are emitted as rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import session_settings
from tillhouse.operators.lookup import SAMPLE_FRACTION, sampled
from tillhouse.sources.scratch import HASH_WRITE_OPTIONS, materialize

SHINGLES_PER_BUCKET = 250_000

# Shingles estimated to occur at least this often are assumed to be shared, so they can be salted to avoid bucket skew.
COMMON_FROM = 50_000

# Tasks aggregate arrays in memory instead of falling back to sort-based aggregation, so their input must be bounded.
_SMALL_TASK_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(1 << 17),
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33

# Line lengths are quantised to one byte, on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 8


def hash_shingles(lines: DataFrame, shingle_size: int, padding: int) -> DataFrame:
    """Explode each `line` into one row per `shingle` hash, with `padding` placeholder tokens at each end."""
    starts_sql = (
        f"explode(sequence({-padding}, n_words + {padding - shingle_size})) AS at"
    )
    tokens_sql = ", ".join(
        f"coalesce(get(tokens, at + {offset}), 0)" for offset in range(shingle_size)
    )
    eligible_lines = lines.filter(shingle_count(shingle_size, padding) > 0)
    return (
        eligible_lines.selectExpr("*", starts_sql)
        .withColumn("shingle", F.expr(f"xxhash64({tokens_sql})"))
        .drop("tokens", "at")
    )


def shingle_count(shingle_size: int, padding: int) -> Column:
    return F.greatest(F.col("n_words") + (2 * padding + 1 - shingle_size), F.lit(0))


def count_overlaps(
    lines: DataFrame,
    shingle_size: int,
    padding: int,
    min_length_ratio: float,
    num_shards: int = 1,
) -> DataFrame:
    """Count, per `line`, the distinct shingles `shared` with other lines and the `repeats` within the line itself.

    Two lines are compared if the shorter has at least `min_length_ratio` of the longer one's word count. Both counts
    are upper bounds, and lines with neither are omitted. `partner`, if set, is a line containing one of the shared
    shingles, chosen by hash. Rows with the same `line` id do not count as overlapping each other. Shingles are
    processed in `num_shards` shards, with only one on disk at a time.
    """
    spark = lines.sparkSession
    stats = lines.selectExpr(
        "sum(n_words + 1)", f"max(line % {1 << _ROW_BITS})", f"max(line >> {_ROW_BITS})"
    ).first()
    estimated_shingles, max_row_number, max_partition_id = (
        value or 0 for value in stats
    )
    row_bits = max(max_row_number.bit_length(), 1)
    id_bits = row_bits + max_partition_id.bit_length()
    num_partitions = max(
        estimated_shingles // (num_shards * SHINGLES_PER_BUCKET) + 1,
        spark.sparkContext.defaultParallelism,
    )
    max_length_steps = (
        math.floor(-math.log2(min_length_ratio) * _STEPS_PER_DOUBLING + 1e-6) + 1
    )
    repacked = lines.withColumn("line", _repack_line_id("line", _ROW_BITS, row_bits))
    entries = _pack_shingle_entries(
        repacked, shingle_size, padding, id_bits, num_shards * num_partitions
    )

    def count_shard_overlaps(shard: int) -> DataFrame:
        by_bucket = entries.filter(F.col("bucket") % num_shards == shard).groupBy(
            "bucket"
        )
        sorted_buckets = by_bucket.agg(
            F.sort_array(F.collect_list("entry")).alias("entries")
        )
        return materialize(
            _find_adjacent_overlaps(sorted_buckets, id_bits, max_length_steps),
            HASH_WRITE_OPTIONS,
        )

    with session_settings(
        spark,
        _SMALL_TASK_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        counts = _sum_overlaps_by_line(
            reduce(DataFrame.union, map(count_shard_overlaps, range(num_shards)))
        )
    return counts.withColumns(
        {
            name: _repack_line_id(name, row_bits, _ROW_BITS)
            for name in ("line", "partner")
        }
    )


def _repack_line_id(column: str, old_bits: int, new_bits: int) -> Column:
    """Resize the row-number field of a line id from `old_bits` to `new_bits`."""
    return F.expr(
        f"shiftleft({column} >> {old_bits}, {new_bits}) | ({column} & {(1 << old_bits) - 1})"
    )


def _pack_shingle_entries(
    lines: DataFrame, shingle_size: int, padding: int, id_bits: int, num_buckets: int
) -> DataFrame:
    """Assign each shingle to a `bucket` and pack it into a 64-bit `entry`.

    The low `id_bits` hold the line id. The high bits hold the hash and line length, or zero for common shingles.
    """
    sample_counts = (
        hash_shingles(sampled(lines), shingle_size, padding).groupBy("shingle").count()
    )
    common_shingles = F.broadcast(
        materialize(
            sample_counts.filter(F.col("count") >= COMMON_FROM * SAMPLE_FRACTION)
        )
    )
    length_sql = f"floor(log2(n_words) * {_STEPS_PER_DOUBLING}) AS length"
    shingles = hash_shingles(
        lines.selectExpr("*", length_sql), shingle_size, padding
    ).join(common_shingles, "shingle", "left")
    return shingles.selectExpr(
        f"pmod(nvl2(count, xxhash64(shingle, line), shingle), {num_buckets}) AS bucket",
        f"nvl2(count, 0, shiftleft(shiftleft(shingle >> {id_bits + 8}, 8) | length, {id_bits})) | line AS entry",
    )


def _find_adjacent_overlaps(
    buckets: DataFrame, id_bits: int, max_length_steps: int
) -> DataFrame:
    """Count overlaps between adjacent sorted `entries` whose quantised lengths differ by at most `max_length_steps`."""
    id_mask = (1 << id_bits) - 1

    def build_partner_sql(offset: int) -> str:
        neighbour = f"get(entries, at + {offset})"
        is_in_range = f"abs(({neighbour} >> {id_bits}) - (entry >> {id_bits})) <= {max_length_steps}"
        return f"if({is_in_range} AND ({neighbour} ^ entry) & {id_mask} > 0, {neighbour} & {id_mask}, NULL)"

    exploded = buckets.selectExpr(
        "entries", "posexplode(entries) AS (at, entry)"
    ).selectExpr(
        f"entry & {id_mask} AS line",
        f"coalesce({build_partner_sql(-1)}, {build_partner_sql(1)}) AS partner",
        f"entry >> {id_bits} = 0 AS is_common",
        "entry <=> get(entries, at - 1) AS is_repeat",
        "entry",
    )
    return _sum_overlaps_by_line(
        exploded.filter("partner IS NOT NULL OR is_common OR is_repeat").selectExpr(
            "line",
            "int(partner IS NOT NULL OR is_common) AS shared",
            "int(is_repeat) AS repeats",
            "partner",
            "nvl2(partner, hash(entry), NULL) AS lot",
        )
    )


def _sum_overlaps_by_line(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("shared", "repeats"))
    return counts.groupBy("line").agg(
        *sums, F.min_by("partner", "lot").alias("partner"), F.min("lot").alias("lot")
    )
