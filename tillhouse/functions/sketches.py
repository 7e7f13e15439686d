"""Approximate distinct counts using bounded-size theta sketches that can be stored and merged.

Counts are exact up to 16,384 distinct values, with about 0.8 percent error beyond that. A sketch uses at most
128 KiB and depends only on the set of values, so duplicates and input order do not affect the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LG_NOM_ENTRIES = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first because theta sketches skip empty strings."""
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _LG_NOM_ENTRIES
    )


def merge_sketches(column: str) -> Column:
    """Aggregate a column of sketches into their union."""
    return F.theta_union_agg(column, _LG_NOM_ENTRIES)


def estimate_distinct_count(sketch: Column | str) -> Column:
    return F.theta_sketch_estimate(sketch)
