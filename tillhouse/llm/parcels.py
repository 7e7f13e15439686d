"""Pack narrow integer rows into binary blocks by bucket, which are much cheaper to shuffle than individual rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import to_binary_array, flatten_binary_array

PACKED_ROWS_SCHEMA = "bucket long, parcel binary"

_ROWS_PER_BATCH = 200_000


def pack_rows_by_bucket(
    batches: Iterator[pa.RecordBatch],
    row_dtype: np.dtype,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Pack the columns named in `row_dtype` into `PACKED_ROWS_SCHEMA` batches. A bucket may span multiple blocks."""
    for batch in _coalesce_batches(batches):
        rows = np.empty(len(batch), row_dtype)
        for name in row_dtype.names:
            rows[name] = batch[name].to_numpy()
        buckets = bucket_fn(rows)
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        buckets, row_bytes = buckets[order], rows.view(np.uint8).reshape(
            len(rows), -1
        ).take(order, axis=0)
        offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        # Transpose to group bytes by position, so the high bytes of small integers form highly compressible runs.
        data = np.concatenate(
            [row_bytes[start:end].T.ravel() for start, end in pairwise(offsets)]
        )
        blocks = to_binary_array(data, offsets * row_dtype.itemsize).cast(pa.binary())
        yield pa.record_batch({"bucket": buckets[offsets[:-1]], "parcel": blocks})


def unpack_rows(blocks: pa.Array, row_dtype: np.dtype) -> np.ndarray:
    """Unpack binary blocks into a single structured array of rows."""
    data, offsets = flatten_binary_array(blocks)
    row_bytes = np.empty(
        (len(data) // row_dtype.itemsize, row_dtype.itemsize), np.uint8
    )
    for start, end in pairwise(offsets):
        row_bytes[start // row_dtype.itemsize : end // row_dtype.itemsize] = (
            data[start:end].reshape(row_dtype.itemsize, -1).T
        )
    return row_bytes.ravel().view(row_dtype)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)
