"""SCD Type 2 history: one row per version of an entity, valid from `start_at` (inclusive) to `end_at` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Entity:
    """An SCD2 entity. A change in a `tracked` attribute starts a new version; other attributes are updated in place."""

    key: str
    attributes: Sequence[str]
    tracked: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]


def apply_snapshots(
    open_versions: DataFrame | None,
    snapshots: DataFrame,
    snapshot_times: Sequence[int],
    entity: Entity,
) -> DataFrame:
    """Apply any number of full snapshots to the open versions, and return those versions along with any new ones.

    `snapshots` has one row per key and `snapshot_at`. `snapshot_times` lists the snapshots in order, in epoch
    microseconds, including any with no valid rows. A key missing from a snapshot has its version closed at that time.
    Requires one shuffle, and each key's window partition is bounded by the number of snapshots.
    """
    records = snapshots.select(
        *entity.columns,
        F.col("snapshot_at").alias("_seen_at"),
        _snapshot_index(snapshot_times).alias("_position"),
    )
    if open_versions is not None:
        existing = open_versions.drop("end_at").withColumnRenamed(
            "start_at", "_seen_at"
        )
        records = records.unionByName(existing.withColumn("_position", F.lit(0)))

    window = Window.partitionBy(entity.key).orderBy("_position")
    tracked = F.struct(*entity.tracked)
    is_consecutive = F.lag("_position").over(window).eqNullSafe(F.col("_position") - 1)
    flagged = records.withColumn(
        "_starts", ~(is_consecutive & F.lag(tracked).over(window).eqNullSafe(tracked))
    )
    return _latest_per_version(flagged, entity, "_position").select(
        *entity.columns,
        "start_at",
        _snapshot_time_at(snapshot_times, F.col("_position") + 1).alias("end_at"),
    )


def history_from_changes(
    changes: DataFrame, sequence_col: str, entity: Entity
) -> DataFrame:
    """Build SCD2 history from change records, one per key and `sequence_col` timestamp. Keys are never deleted."""
    window = Window.partitionBy(entity.key).orderBy("_seen_at")
    tracked = F.struct(*entity.tracked)
    flagged = changes.withColumn("_seen_at", F.col(sequence_col)).withColumns(
        {
            "_starts": ~F.lag(tracked).over(window).eqNullSafe(tracked),
            "end_at": F.lead("_seen_at").over(window),
        }
    )
    return _latest_per_version(flagged, entity, "_seen_at").select(
        *entity.columns, "start_at", "end_at"
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the open version of each key, with `start_at` renamed to `effective_from`."""
    return (
        history.filter("end_at IS NULL")
        .drop("end_at")
        .withColumnRenamed("start_at", "effective_from")
    )


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, as_of: Column, how: str = "inner"
) -> DataFrame:
    """Join each row to the version of its key valid at `as_of`. Versions don't overlap, so no row is duplicated."""
    is_effective = (F.col("start_at") <= as_of) & (
        F.col("end_at").isNull() | (F.col("end_at") > as_of)
    )
    versions = history.withColumnRenamed(key, "_key")
    return df.join(versions, (F.col(key) == F.col("_key")) & is_effective, how).drop(
        "_key"
    )


def diff_snapshots(
    snapshots: DataFrame, snapshot_times: Sequence[int], entity: Entity
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots. See `apply_snapshots` for the inputs."""
    window = Window.partitionBy(entity.key).orderBy("_position")
    position = F.col("_position")
    compared = snapshots.withColumn(
        "_position", _snapshot_index(snapshot_times)
    ).withColumns(
        {
            "_before": F.lag(F.struct(*entity.attributes)).over(window),
            "_was_there": F.lag(position).over(window).eqNullSafe(position - 1),
            "_stays": F.lead(position).over(window).eqNullSafe(position + 1)
            | (position == len(snapshot_times)),
        }
    )
    changed_names = (
        F.when(F.expr(f"NOT ({name} <=> _before.{name})"), name)
        for name in sorted(entity.attributes)
    )
    compared = compared.withColumn("_changed", F.concat_ws(",", *changed_names))

    def build_change(
        condition: str, change_type: str, changed_at: Column, columns: Column
    ) -> Column:
        fields = (
            changed_at.alias("snapshot_at"),
            F.lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
        )
        return F.when(F.expr(condition), F.struct(*fields))

    changes = F.array(
        build_change("NOT _was_there", "insert", F.col("snapshot_at"), F.lit("")),
        build_change(
            "_was_there AND _changed <> ''",
            "update",
            F.col("snapshot_at"),
            F.col("_changed"),
        ),
        build_change(
            "NOT _stays",
            "delete",
            _snapshot_time_at(snapshot_times, position + 1),
            F.lit(""),
        ),
    )
    return compared.select(entity.key, F.inline(changes)).filter(
        "change_type IS NOT NULL"
    )


def _latest_per_version(flagged: DataFrame, entity: Entity, order: str) -> DataFrame:
    """Keep the last row of each version, as delimited by `_starts`. That row has the latest untracked attributes."""
    window = Window.partitionBy(entity.key).orderBy(order)
    start_at = F.max(F.when(F.col("_starts"), F.col("_seen_at"))).over(window)
    return flagged.withColumns(
        {"start_at": start_at, "_ends": F.lead("_starts", 1, True).over(window)}
    ).filter("_ends")


def _snapshot_times_array(snapshot_times: Sequence[int]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(map(str, snapshot_times))}) AS array<bigint>)"
    )


def _snapshot_index(snapshot_times: Sequence[int]) -> Column:
    return F.array_position(
        _snapshot_times_array(snapshot_times), F.unix_micros("snapshot_at")
    ).cast("int")


def _snapshot_time_at(snapshot_times: Sequence[int], position: Column) -> Column:
    return F.timestamp_micros(
        F.try_element_at(_snapshot_times_array(snapshot_times), position)
    )
