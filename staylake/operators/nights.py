"""Expanding stays into the nights they hold.

A stay holds every night d with date(check_in) <= d < date(check_out). Night
expansion turns interval overlap into an equi-join or a group on
(room, night), which hash-partitions evenly even when one room or one guest
holds a large share of all stays. The expansion is clamped to a window so that
a report over one month never expands whole histories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import date_lit, ts_lit


def held_nights(stays: DataFrame, keep: list[str], first: dt.date | None = None,
                last: dt.date | None = None) -> DataFrame:
    """One row per (kept columns, night) for each night a stay holds within [first, last]."""
    start = F.col("check_in_date").cast("date")
    end = F.date_sub(F.col("check_out_date").cast("date"), 1)
    if first is not None:
        stays = stays.filter(F.col("check_out_date") >= ts_lit(first + dt.timedelta(days=1)))
        start = F.greatest(start, date_lit(first))
    if last is not None:
        stays = stays.filter(F.col("check_in_date") < ts_lit(last + dt.timedelta(days=1)))
        end = F.least(end, date_lit(last))
    return (stays.select(*keep, start.alias("_first"), end.alias("_last"))
            .filter(F.col("_first") <= F.col("_last"))
            .select(*keep, F.explode(F.sequence("_first", "_last")).alias("night")))
