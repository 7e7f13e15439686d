"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillhouse.sources.schemas import quote_identifier
from tillhouse.sources.scratch import materialize

BROADCAST_LIMIT_KEY = "spark.tillhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Hot keys are detected in this fraction of the rows and salted so each bucket holds at most 1 / MIN_SKEW_PARTITIONS of them.
SAMPLE_FRACTION = 0.01
MIN_SKEW_PARTITIONS = 1000

_BYTES_PER_VALUE = 16


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins and batches.

    A table within `spark.tillhouse.broadcastLimitBytes` is broadcast, which avoids a shuffle. A larger one uses a
    shuffle join with salted hot keys, detected in a sample of the rows being joined. The sample only affects
    partitioning, never the result, and any hot key that it misses is left to adaptive query execution (AQE)
    to split.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        observation = Observation()
        self.table = materialize(
            table.observe(observation, F.sum(_estimate_row_bytes(table)).alias("bytes"))
        )
        self.size_in_bytes = observation.get["bytes"] or 0
        self.keys = list(keys)

    def reduced_to(self, table: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from a derived table no larger than this one. Skips materialization if this one can be broadcast."""
        if not self.fits_broadcast:
            return Lookup(table, *keys)
        derived = copy(self)
        derived.table, derived.keys = table, list(keys)
        return derived

    @property
    def fits_broadcast(self) -> bool:
        """Whether broadcast joins are enabled in the session and the table is within the size limit."""
        conf = self.table.sparkSession.conf
        is_disabled = conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
        return not is_disabled and self.size_in_bytes <= int(
            conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT))
        )

    def join(
        self,
        rows: DataFrame,
        how: str = "inner",
        sample: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Join `rows` to the lookup table with an inner, left, semi or anti join.

        If `rows` is expensive to compute, `sample` should apply the same transformations to `sampled` input.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        hot_keys = F.broadcast(
            find_hot_keys(sample() if sample else sampled(rows), self.keys)
        )
        replicated = self.table.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.expr("explode(sequence(0, coalesce(_copies, 1) - 1))")
        )
        # Null join keys never match, so they can take any salt. The input partition ID is used as the salt because it
        # is stable across task retries, unlike a random salt, and spreads identical rows, unlike a row hash.
        num_buckets = F.coalesce(
            "_copies",
            *(F.when(F.isnull(key), MIN_SKEW_PARTITIONS) for key in self.keys),
            F.lit(1),
        )
        salted = rows.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.spark_partition_id() % num_buckets
        )
        return (
            salted.drop("_copies")
            .join(replicated.drop("_copies"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def sampled(rows: DataFrame) -> DataFrame:
    """Return a sample large enough to detect hot keys."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    sample: DataFrame, keys: Sequence[str], buckets_col: str = "_copies"
) -> DataFrame:
    """Return the keys that exceed one partition's share of the sample, with their salt bucket count in `buckets_col`.

    The partition count is the larger of `MIN_SKEW_PARTITIONS` and the shuffle partitions. It also bounds the result's row count.
    """
    num_partitions = max(
        MIN_SKEW_PARTITIONS,
        int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    counts = sample.groupBy(*keys).count()
    num_buckets = F.ceil(
        F.col("count") * num_partitions / counts.select(F.sum("count")).scalar()
    )
    return materialize(
        counts.select(*keys, num_buckets.alias(buckets_col)).filter(
            F.col(buckets_col) > 1
        )
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    size = F.lit(_BYTES_PER_VALUE * len(table.columns))
    for field in table.schema:
        value = F.col(quote_identifier(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(value))
        elif not isinstance(field.dataType, AtomicType):
            # A nested value takes at least three characters as a string, and eight bytes plus its text in memory.
            size += 3 * F.zeroifnull(F.octet_length(value.cast("string")))
    return size
