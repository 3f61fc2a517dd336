"""Nightly entry point: run every report for one as-of time and store each result under that date."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import DEFAULT_AS_OF, parse_ts
from staylake.plans import guests, operations, revenue, rooms
from staylake.schema import SCHEMAS
from staylake.sources import Tables, job
from staylake.sources.runs import all_runs, finish_run, finished_runs, is_finished, latest_run, start_run
from staylake.sources.storage import work_dir

# Reports in the nightly run; True marks those that take the as-of time.
REPORTS = (
    ("overnight_room_extremes", rooms.overnight_room_extremes, False),
    ("meeting_room_extremes", rooms.meeting_room_extremes, False),
    ("food_bill", operations.food_bill, False),
    ("stay_history", guests.stay_history, False),
    ("available_rooms", rooms.available_rooms, False),
    ("last_stay_food_orders", guests.last_stay_food_orders, False),
    ("occupied_rooms", rooms.occupied_rooms, True),
    ("active_food_orders", operations.active_food_orders, True),
    ("top_food_items", operations.top_food_items, True),
    ("room_availability_status", rooms.room_availability_status, True),
    ("reservation_details", operations.reservation_details, False),
    ("reservations_in_range", operations.reservations_in_range, False),
    ("branch_reservations", operations.branch_reservations, False),
    ("employee_directory", operations.employee_directory, False),
    ("monthly_revenue", revenue.monthly_revenue, False),
    ("revenue_by_room_type", revenue.revenue_by_room_type, True),
    ("high_cancellation_users", guests.high_cancellation_users, False),
    ("top_spenders", guests.top_spenders, True),
    ("most_active_users", guests.most_active_users, True),
    ("average_room_price", rooms.average_room_price, False),
    ("room_satisfaction_trend", rooms.room_satisfaction_trend, True),
    ("room_price_bands", rooms.room_price_bands, False),
    ("hotel_revenue_ranking", revenue.hotel_revenue_ranking, False),
)


def _inputs(db: Tables, run: str) -> Tables:
    """The tables as they were when the run began: the first time their files are listed in the run's folder."""
    spark, listing = db.spark, f"{run}/inputs"
    if not finished_runs(spark, listing):
        part = start_run(spark, listing)
        files = [(t, unquote(file)) for t in db.stored() for file in db[t].inputFiles()]
        spark.createDataFrame(files, "table_name string, file string").write.parquet(f"{part}/rows")
        finish_run(spark, part)
    by_table: dict[str, list[str]] = {}
    for row in spark.read.parquet(f"{latest_run(spark, listing)}/rows").collect():
        by_table.setdefault(row.table_name, []).append(row.file)
    return db.replace(**{t: spark.read.schema(SCHEMAS[t]).parquet(*files) for t, files in by_table.items()})


def _day(output: str, as_of: str) -> str:
    return f"{output}/as_of_date={parse_ts(as_of).date().isoformat()}"


@job
def daily_report_snapshots(db: Tables, as_of: str = DEFAULT_AS_OF, output: str | None = None,
                           parallelism: int = 4) -> DataFrame:
    """Store every report for one date in `output`, and return the reports' row counts.

    A date's reports are written to one run folder. If a run stopped, the next one goes on with it: it keeps the reports
    already written and reads the same files of the tables for the others, whatever was added since. Once a run is
    finished, running the date again starts afresh and replaces it. `report_snapshot` reads a stored report. Up to
    `parallelism` reports are written at once, so that small ones do not leave the cluster idle while a large one runs.

    Tables given as DataFrames are read as they are.
    """
    spark = db.spark
    day = _day(output or work_dir(spark, "daily_report_snapshots"), as_of)
    runs = all_runs(spark, day)
    run = runs[-1] if runs and not is_finished(spark, runs[-1]) else start_run(spark, day)
    tables = _inputs(db, run)

    def write(entry) -> None:
        name, report, takes_clock = entry
        if finished_runs(spark, f"{run}/{name}"):
            return
        part = start_run(spark, f"{run}/{name}")
        (report(tables, as_of=as_of) if takes_clock else report(tables)).write.parquet(f"{part}/rows")
        finish_run(spark, part)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for done in [pool.submit(write, entry) for entry in REPORTS]:
            done.result()
    counts = [spark.read.parquet(f"{latest_run(spark, f'{run}/{name}')}/rows").select(
        F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("n_rows")) for name, _, _ in REPORTS]
    part = start_run(spark, f"{run}/summary")
    reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{part}/rows")
    finish_run(spark, part)
    finish_run(spark, run)
    return spark.read.parquet(f"{part}/rows")


def report_snapshot(spark: SparkSession, output: str, report: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A stored report (or the `summary`) of the last finished run for a date."""
    run = latest_run(spark, _day(output, as_of))
    return spark.read.parquet(f"{latest_run(spark, f'{run}/{report}')}/rows")
