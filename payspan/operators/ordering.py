"""Listing positions for ordered reports.

A row number over a window without ``partitionBy`` runs in one task, which
does not scale.  Instead the rows are range-partitioned and sorted by Spark,
each row gets its index inside its sorted partition, and a partition's offset
is the number of rows in the partitions before it.  Only one row per
partition (a few thousand at most) is summed on the small side.

The sorted rows are checkpointed to the session's reliable checkpoint folder
first, so the partition layout that the offsets describe is exactly the one the
positions are read from, even if an executor is lost and tasks are rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payspan.sources.sinks import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def with_position(df: DataFrame, keys, descending: bool = False, nulls_last: bool | None = None) -> DataFrame:
    """Add ``Position`` = 1..n following the sort on ``keys``.

    Ascending sorts put nulls first and descending sorts put them last unless
    ``nulls_last`` says otherwise.  Ties take their positions in any order.
    """
    if nulls_last is None:
        nulls_last = descending
    shared_dir(df.sparkSession)
    order = []
    for k in keys:
        c = F.col(k)
        if descending:
            c = c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
        else:
            c = c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
        order.append(c)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    index_in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part", "inner")
        .withColumn("Position", (F.coalesce(F.col("_offset"), F.lit(0)) + index_in_part + 1).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )
