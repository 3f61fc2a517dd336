"""Per-guest running counts that stay balanced when one guest holds a large share of rows.

A window partitioned by guest would send all of a hot guest's rows to one
task, and so would one partitioned by (guest, day) when a corporate account
checks in hundreds of rooms on the same day. Instead every row is numbered in
one global order (guest, time, tie-break) with the distributed consecutive-id
operator, whose range partitioning splits a hot guest across many tasks; a
row's count of earlier rows is its number minus the first number of its
guest, and that first number is a partial-aggregate minimum per guest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.ids import consecutive_ids


def earlier_rows(df: DataFrame, guest: str, ts: str, tiebreak: str, name: str) -> DataFrame:
    """Add ``name``: how many rows of the same guest come strictly before this row by (ts, tiebreak).

    ``guest`` must be non-null.
    """
    numbered = consecutive_ids(df, [F.asc_nulls_last(guest), F.asc_nulls_last(ts), F.asc_nulls_last(tiebreak)],
                               "_pos", F.lit(0).cast("bigint"))
    first = numbered.groupBy(guest).agg(F.min("_pos").alias("_first"))
    return (numbered.join(first, guest)
            .withColumn(name, (F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_pos", "_first"))


def previous_row(df: DataFrame, guest: str, ts: str, tiebreak: str, carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the ``carry`` columns of the same guest's previous row by (ts, tiebreak), null for a first row.

    Works like a lag over a guest-partitioned window, but rows are numbered in
    one global order and each row is joined to the row numbered one less, an
    equi-join on a unique number that spreads evenly whatever the guest.
    ``guest`` must be non-null.
    """
    numbered = consecutive_ids(df, [F.asc_nulls_last(guest), F.asc_nulls_last(ts), F.asc_nulls_last(tiebreak)],
                               "_pos", F.lit(0).cast("bigint"))
    before = numbered.select((F.col("_pos") + 1).alias("_pos"), F.col(guest).alias("_prev_guest"),
                             *[F.col(c).alias(prefix + c) for c in carry])
    joined = numbered.join(before, "_pos", "left")
    same = F.col("_prev_guest") == F.col(guest)
    return joined.select(*df.columns, *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in carry])
