"""64-bit SimHash fingerprints (Charikar, 2002), and tiling to distribute skewed buckets across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64

# Pack the counters for bits n and n + 32 into one long to halve the number of sums. Assumes < 2**30 features per text.
_HALF_BITS = BITS // 2
_BOTH_HALVES = 1 | 1 << _HALF_BITS
_GUARD = 30

# Maximum value of a 4-bit counter. Pre-summing a chunk of features within a row avoids most aggregate updates.
_CHUNK_SIZE = 15
_EVERY_FOURTH_BIT = 0x1111_1111_1111_1111
_MAX_LONG = 2**63 - 1


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], features: Column
) -> DataFrame:
    """Compute one `fingerprint` per key from an array of strings. Keys with no features are omitted.

    A bit is set if it is set in more than half of the features' XXH64 hashes (seed 42). Duplicate rows scale all
    counts equally, so they don't change the fingerprint.
    """
    chunks_df = _count_bits_per_chunk(
        df.select(*keys, features.alias("features")), keys
    )
    counters = (
        f"shiftright(counts{bit % 4}, {bit - bit % 4}) & {_CHUNK_SIZE * _BOTH_HALVES}"
        for bit in range(_HALF_BITS)
    )
    counts_df = chunks_df.groupBy(*keys).agg(
        F.expr(f"(sum(size) DIV 2 + {1 << _GUARD}) * {_BOTH_HALVES} AS half"),
        *(
            F.expr(f"sum({counter}) AS ones{bit}")
            for bit, counter in enumerate(counters)
        ),
    )
    # Subtracting a counter from half the feature count borrows from the guard bit iff the counter is a majority.
    votes = (
        f"shiftleft(shiftright(~(half - ones{bit}), {_GUARD}) & {_BOTH_HALVES}, {bit})"
        for bit in range(_HALF_BITS)
    )
    return counts_df.selectExpr(*keys, f"{' | '.join(votes)} AS fingerprint")


def _count_bits_per_chunk(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per chunk of `size` features. The nibbles of `counts<n>` count set bits at n, n + 4, ..."""

    def build_counts_expr(bit: int) -> str:
        # Subtract from the maximum long because adding would overflow in the top nibble.
        masked_bits = " - ".join(
            f"(shiftright(hash{n}, {bit}) & {_EVERY_FOURTH_BIT})"
            for n in range(_CHUNK_SIZE)
        )
        return f"({_MAX_LONG} - {masked_bits}) ^ {_MAX_LONG} AS counts{bit}"

    offsets = (
        f"explode(sequence(0, nullif(size(features), 0) - 1, {_CHUNK_SIZE})) AS at"
    )
    hashes = (
        f"if(at + {n} < size(features), xxhash64(get(features, at + {n})), 0) AS hash{n}"
        for n in range(_CHUNK_SIZE)
    )
    hashed_df = df.selectExpr("*", offsets).selectExpr(
        *keys, f"least(size(features) - at, {_CHUNK_SIZE}) AS size", *hashes
    )
    return hashed_df.selectExpr(*keys, "size", *map(build_counts_expr, range(4)))


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def replicate_to_tiles(
    df: DataFrame,
    member_col: Column,
    num_cols: Column,
    num_rows: Column,
    is_probe: Column,
) -> DataFrame:
    """Replicate each record to the `tile`s of its bucket's grid that need it.

    Hashing `member_col` assigns probes to one of `num_rows` grid rows and entries to one of `num_cols` grid columns.
    Probes are replicated across their row and entries across their column, so each pair shares exactly one tile.
    """
    row = F.pmod(F.xxhash64(member_col), num_rows)
    column = F.pmod(F.xxhash64(member_col), num_cols)
    probe_tiles = F.sequence(row * num_cols, row * num_cols + num_cols - 1)
    entry_tiles = F.sequence(column, num_rows * num_cols - 1, num_cols)
    return df.withColumn(
        "tile", F.explode(F.when(is_probe, probe_tiles).otherwise(entry_tiles))
    )
