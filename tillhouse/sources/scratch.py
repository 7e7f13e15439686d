"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import StoragePath

P = ParamSpec("P")
T = TypeVar("T")

# Parquet options for data that is mostly hashes, where dictionary encoding is slow and soon falls back to plain.
HASH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class _Step(NamedTuple):
    folder: StoragePath
    rows: DataFrame


_STEPS: ContextVar[list[_Step]] = ContextVar("steps")


def create_scratch_folder(spark: SparkSession) -> StoragePath:
    """A new, empty folder under `spark.checkpoint.dir`, which is removed when the application ends."""
    folder = (
        StoragePath(spark, _get_checkpoint_dir(spark)) / f"tillhouse-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_on_exit()
    return folder


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage. Unlike a checkpoint, Parquet keeps column pruning and size statistics."""
    folder = create_scratch_folder(df.sparkSession)
    df.write.options(**(options or {})).parquet(str(folder / "rows"))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        (folder / "rows").as_pattern()
    )
    _STEPS.get([]).append(_Step(folder, materialized_df))
    return materialized_df


@contextmanager
def temporary_steps() -> Iterator[list[_Step]]:
    """Delete everything materialized in this context on exit, so that loops and streams don't accumulate scratch data."""
    steps: list[_Step] = []
    token = _STEPS.set(steps)
    try:
        yield steps
    finally:
        _STEPS.reset(token)
        for step in steps:
            step.folder.remove()


def keeps_only_result(job: Callable[P, T]) -> Callable[P, T]:
    """Decorate a multi-step job to materialize its result and then delete its intermediate results.

    The job must return a DataFrame, or an object such as a lookup that wraps its last materialized step.
    """

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        with temporary_steps() as steps:
            result = job(*args, **kwargs)
            if isinstance(result, DataFrame) and not (
                steps and result is steps[-1].rows
            ):
                result = materialize(result)
            result_step = steps.pop()
        _STEPS.get([]).append(result_step)
        return result

    return wrapper


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
