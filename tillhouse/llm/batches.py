"""Helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

# Working arrays are tens of times the size of their texts, so a batch is worked through in slices.
SLICE_SIZE = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session says otherwise, send Python 8 MiB at a time: each batch is held several times over."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes add up to less than `limit` plus the size of one element."""
    before = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(before // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def iter_array_slices(values: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Stretches of whole texts or lists, of about `limit` bytes or elements."""
    sizes = (
        pc.list_value_length(values)
        if hasattr(values, "offsets")
        else pc.binary_length(values)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy().astype(np.int64) + 1, limit)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def sliced_udf(
    function: Callable[..., pa.Array], returns: str, limit: int = SLICE_SIZE
) -> Callable[..., Column]:
    """A column function from one over Arrow arrays, which is given `slices` of its first argument.

    It is marked so that the optimiser never copies it into a filter, where it would run a second time.
    """
    arrow_type = ddl_to_arrow_type(returns)

    def on_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            function(*(array[rows] for array in arrays))
            for rows in iter_array_slices(arrays[0], limit)
        ]
        return pa.chunked_array(
            [result.cast(arrow_type) for result in results], arrow_type
        ).combine_chunks()

    on_batch.__name__ = function.__name__
    return F.arrow_udf(on_batch, returns).asNondeterministic()


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    """Like `applyInArrow`, for groups too small to be worth a call each: the function gets many whole ones at a time.

    Their rows come in the order of a further column `group`, which is a hash of the keys.
    """
    schema = pa.schema(ddl_to_arrow_type(returns))

    def whole_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        held = []
        for batch in batches:
            groups = batch["group"].to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))
            if last or (held and held[-1]["group"][0] != batch["group"][0]):
                yield [*held, batch[:last]]
                held = []
            held.append(batch[last:])
        if held:
            yield held

    def on_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            function(pa.concat_batches(some)).select(schema.names).cast(schema)
            for some in whole_groups(batches)
        )

    on_partition.__name__ = function.__name__
    ordered = (
        rows.repartition(*keys)
        .withColumn("group", F.xxhash64(*keys))
        .sortWithinPartitions("group")
    )
    return ordered.mapInArrow(on_partition, returns)


def deduplicate_and_group(
    batch: pa.RecordBatch, keys: Sequence[str], members: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """One row for each value of these integer columns, sorted by them, and the offsets that bound equal `keys`."""
    columns = np.stack([batch[name].to_numpy() for name in (*keys, *members)])
    order = np.lexsort(columns[::-1])
    differs = np.diff(columns[:, order], prepend=~columns[:, order[:1]]) != 0
    distinct = differs.any(axis=0)
    opens = differs[: len(keys)].any(axis=0)[distinct]
    return batch.take(order[distinct]), np.flatnonzero(np.append(opens, True))


def broadcast_with_code(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object of bounded size together with the code of its class. Each worker unpacks it once."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue:
    def __init__(self, pickled: bytes) -> None:
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets that bound each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets that bound runs of the given sizes when they are laid end to end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_list_offsets(values: pa.Array) -> np.ndarray:
    """Where each list lies in `values.flatten()`. A null list is empty."""
    return sizes_to_offsets(pc.list_value_length(values).fill_null(0).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, one range after another."""
    bounds = sizes_to_offsets(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def find_covered_ranges(
    starts: np.ndarray, ends: np.ndarray, depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The longest half-open ranges, in order, in which every point lies in at least `depth` of the given ones."""
    points, which = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    deep = np.cumsum(np.bincount(which, np.repeat([1, -1], len(starts)))) >= depth
    edges = points[np.flatnonzero(np.diff(deep, prepend=False))]
    return edges[::2], edges[1::2]
