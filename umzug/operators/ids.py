"""Dense surrogate keys without funnelling rows through one task."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from umzug.session import checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition in the upper bits


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str = "id",
                     start: int | F.Column = 1) -> DataFrame:
    """Number rows 1, 2, ... (plus ``start - 1``) in ``order_cols`` order.

    ``order_cols`` must identify a row uniquely so that the numbering is
    deterministic.  Rows are range-partitioned and sorted on
    the cluster; each partition numbers its own rows and a table with one
    row per partition supplies the offsets, so no single task sees all rows.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    # Range boundaries come from a sample whose outcome depends on the order
    # in which shuffle blocks arrive, so the partitioned rows are written
    # once and both the counts and the numbering read that same copy.
    tagged = (ordered.withColumn("_mono", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mono", _PARTITION_BITS))
              .withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part"), _PARTITION_BITS))
              .drop("_mono"))
    written = f"{checkpoint_dir(df.sparkSession)}/numbered-{uuid.uuid4().hex}"
    tagged.write.option("compression", "zstd").parquet(written)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(written)
    # One row per partition: small by construction, so broadcasting it is safe.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
