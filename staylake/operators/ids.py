"""Consecutive ids for a batch, in a given order, without a single-task global window.

The batch is range-partitioned by the order (a distributed sort), each row
gets its position within its partition, and a partition's offset is the
number of rows in all earlier partitions. Only one count per partition
reaches the offset table, so it is broadcast with a proven size bound. The
sorted batch is checkpointed first, so the partition a row lands in cannot
change between counting and numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.storage import freeze

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def consecutive_ids(df: DataFrame, order: Sequence[Column], id_col: str, start: Column) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order`` (ties in any order)."""
    tagged = freeze(df.orderBy(*order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_mono", F.monotonically_increasing_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start + F.col("_offset") + position).cast("bigint"))
            .drop("_part", "_mono", "_offset"))
