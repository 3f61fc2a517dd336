"""Numbering the rows of each group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is numbered in.
CELLS = 64


def numbered(rows: DataFrame, groups: list[str], key: str, first: str | None = None) -> DataFrame:
    """`rows` with `number`, from 0 and gapless in each group; rows where `first` is true come before the others.

    `key` tells the rows of a group apart. Each group is dealt to cells by a hash of it. The cells are numbered on their own,
    and each then starts where the one before it ends, so a group that holds much of the table spreads over many tasks.
    """
    rank = F.lit(0) if first is None else F.when(F.col(first), 0).otherwise(1)
    cell = ["_rank", "_cell"]
    dealt = rows.withColumn("_rank", rank).withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
    sizes = dealt.groupBy(*groups, *cell).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*groups).orderBy(*cell)) - F.col("_size")
    place = F.row_number().over(Window.partitionBy(*groups, *cell).orderBy(key)) - 1
    return (dealt.withColumn("_place", place).join(sizes.withColumn("_before", before), [*groups, *cell])
            .withColumn("number", F.col("_before") + F.col("_place")).select(*rows.columns, "number"))
