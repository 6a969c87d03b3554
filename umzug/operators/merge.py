"""Order-sensitive merges: last non-NULL value per column, first row per key.

The winner is chosen by an explicit order column captured at the scan, never
by ``first``/``last``/``dropDuplicates``, which depend on partitioning.  Both
merges are plain aggregates, so Spark combines map-side before the shuffle
and a hot key (one e-mail holding a large share of rows) costs one partial
row per task rather than a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_non_null(value: str, order: str | Column) -> Column:
    """Aggregate: the value of the latest row (by ``order``) where it is not NULL."""
    order = F.col(order) if isinstance(order, str) else order
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order)).alias(value)


def merge_last_non_null(df: DataFrame, keys: list[str], values: list[str], order: str) -> DataFrame:
    """One row per key; every value column is its last non-NULL value."""
    return df.groupBy(*keys).agg(*[last_non_null(v, order) for v in values])


def first_row_per_key(df: DataFrame, keys: list[str], values: list[str], order: str) -> DataFrame:
    """One row per key holding the values of its earliest row, taken together."""
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_first." + v).alias(v) for v in values])


def insert_if_absent(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` plus the rows of ``new`` whose key ``old`` lacks; existing rows always win.

    ``new`` must already hold one row per key (see :func:`first_row_per_key`).
    Rows with a NULL key part never conflict and are all added.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    fresh = new.where(complete).join(old.where(complete).select(*keys), keys, "left_anti")
    return old.unionByName(fresh).unionByName(new.where(~complete))
