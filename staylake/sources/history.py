"""Every state that rows have had, kept from full exports of a table that is overwritten in place.

Each export gets a run folder with two tables: `closed` has the states that it ended, `open` those that hold after it. The
history is every `closed` and the last `open`. An export is therefore compared with the states that still hold and never
with the whole history, and an export that stopped on the way leaves nothing behind that readers see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import date_lit, parse_date
from staylake.sources.runs import finish_run, finished_runs, start_run
from staylake.sources.storage import freeze


def last_export(spark: SparkSession, location: str) -> dt.date | None:
    """Date of the last export that the history has taken in."""
    runs = finished_runs(spark, location)
    return spark.read.parquet(f"{runs[-1]}/export").first()["date"] if runs else None


def apply_export(rows: DataFrame, date: str | dt.date, location: str) -> None:
    """Bring the history up to date with the full export `rows` of a `date`.

    A state that the export shows unchanged goes on; one that it lacks or shows otherwise ends, and the new one begins. Nulls
    equal nulls, text compares exactly, and a row that the export holds twice is one state. Applying the last export again
    does nothing, an earlier one is an error. Columns must be comparable, which rules out maps.
    """
    spark, date = rows.sparkSession, parse_date(date)
    last = last_export(spark, location)
    if last is not None and date < last:
        raise ValueError(f"the export of {date} is older than the last one of {last}")
    if date == last:
        return
    shown = rows.withColumns({"valid_from": F.lit(None).cast("date"), "_shown": F.lit(True)})
    if last is not None:
        held = spark.read.parquet(f"{finished_runs(spark, location)[-1]}/open").withColumn("_shown", F.lit(False))
        shown = shown.unionByName(held)
    run = start_run(spark, location)
    states = shown.groupBy(*rows.columns).agg(F.max("valid_from").alias("valid_from"), F.max("_shown").alias("_shown"))
    states = freeze(states.withColumn("valid_from", F.coalesce("valid_from", date_lit(date))))
    states.filter("_shown").drop("_shown").write.parquet(f"{run}/open")
    states.filter("not _shown").drop("_shown").withColumn("valid_to", date_lit(date)).write.parquet(f"{run}/closed")
    spark.range(1).select(date_lit(date).alias("date")).write.parquet(f"{run}/export")
    finish_run(spark, run)


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """All states with `valid_from` and `valid_to`, the dates of the first export with the state and the first without it.

    `valid_to` is null for states that the last export shows.
    """
    runs = finished_runs(spark, location)
    if not runs:
        raise FileNotFoundError(f"no finished export in {location}")
    now = spark.read.parquet(f"{runs[-1]}/open").withColumn("valid_to", F.lit(None).cast("date"))
    return now.unionByName(spark.read.parquet(*[f"{run}/closed" for run in runs]))
