"""Structured Streaming jobs over the operational tables.

Each table is read as an append-only file stream with its declared schema.
Rollups keep their running aggregates in the state store and rewrite their
small result table after every micro-batch (complete mode); de-duplicating
jobs look ids up in the clean table and append only new ones. Every job resumes
from its checkpoint after a stop. Late rows always count: no watermark drops
them, so the rollups' state holds one entry per group (month, day, branch).

Each ``start_*`` function starts the query and returns it; the job functions
of the same name run it until all available input is consumed and return the
result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions.dates import month_of
from staylake.operators.reach import stay_hotels
from staylake.schema import SCHEMAS
from staylake.sources.files import exists, is_dir
from staylake.sources.storage import freeze, work_dir
from staylake.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one table: its folder of Parquet files, or its single file inside ``root``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder = table_path(root, table)
    if is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_dir(spark, name) if output is None or checkpoint is None else None
    return (output or os.path.join(base, "table"), checkpoint or os.path.join(base, "checkpoint"))


def _replace_result(location: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(location)
    return write


def _rollup(rows: DataFrame, name: str, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (rows.writeStream.queryName(name).outputMode("complete")
            .foreachBatch(_replace_result(output))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _run(query: StreamingQuery, spark: SparkSession, output: str) -> DataFrame:
    query.awaitTermination()
    return spark.read.parquet(output)


AVAILABLE_NOW = {"availableNow": True}


def start_monthly_revenue(spark: SparkSession, root: str, output: str, checkpoint: str,
                          trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Monthly room and food totals, every stored row counted however late."""
    pay = table_stream(spark, root, "payment").select("created_at", "amount", F.lit("room").alias("service_type"))
    food = table_stream(spark, root, "food_order").select("created_at", "amount", F.lit("food").alias("service_type"))
    totals = (pay.unionByName(food).groupBy(month_of("created_at").alias("month"), "service_type")
              .agg(F.sum("amount").alias("total_amount")))
    return _rollup(totals, "monthly_revenue", output, checkpoint, trigger)


def stream_monthly_revenue(spark: SparkSession, root: str, output: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "stream_monthly_revenue", output, checkpoint)
    result = _run(start_monthly_revenue(spark, root, output, checkpoint), spark, output)
    return result.select("month", "service_type", F.col("total_amount").cast("decimal(20,2)").alias("total_amount"))


def _add_unknown(table: str, key: str, location: str):
    """Append a micro-batch's rows whose id the clean table does not have yet.

    The clean table itself is the memory: nothing is kept in state, a new checkpoint repeats no row, and a batch that is
    run again after a stop adds only what is still missing. Stored ids are matched with the batch's own ids first, so the
    clean table is read once, one column wide, and not shuffled for a small batch.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates([key])
        if exists(spark, location):
            stored = spark.read.schema(SCHEMAS[table]).parquet(location).select(key)
            rows = rows.join(stored.join(batch.select(key).distinct(), key, "left_semi"), key, "left_anti")
        rows.select(*SCHEMAS[table].fieldNames()).write.mode("append").parquet(location)
    return write


def _start_dedup(spark: SparkSession, root: str, table: str, key: str, output: str, checkpoint: str,
                 trigger: dict) -> StreamingQuery:
    return (table_stream(spark, root, table).writeStream.queryName(f"{table}_dedup")
            .foreachBatch(_add_unknown(table, key, output))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_payment_dedup(spark: SparkSession, root: str, output: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Clean payment table: each payment_id written once, re-deliveries at any distance dropped."""
    return _start_dedup(spark, root, "payment", "payment_id", output, checkpoint, trigger)


def stream_payment_dedup(spark: SparkSession, root: str, output: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "stream_payment_dedup", output, checkpoint)
    return _run(start_payment_dedup(spark, root, output, checkpoint), spark, output).select(
        *SCHEMAS["payment"].fieldNames())


def start_food_order_dedup(spark: SparkSession, root: str, output: str, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Clean food-order table: each order_id written once."""
    return _start_dedup(spark, root, "food_order", "order_id", output, checkpoint, trigger)


def stream_food_order_dedup(spark: SparkSession, root: str, output: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "stream_food_order_dedup", output, checkpoint)
    return _run(start_food_order_dedup(spark, root, output, checkpoint), spark, output).select(
        *SCHEMAS["food_order"].fieldNames())


def start_hotel_rating_by_month(spark: SparkSession, root: str, output: str, checkpoint: str,
                                trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Feedback count and rating sum per branch and month; each feedback once per branch it reaches.

    The stay-to-branch relation is static: it is computed once per run and
    materialised, so micro-batches join against stored rows.
    """
    reach = freeze(stay_hotels(read_table(spark, root, "overnight_room_reservation"),
                               read_table(spark, root, "overnight_room")))
    rated = (table_stream(spark, root, "feedback")
             .filter(F.col("created_at").isNotNull() & F.col("rating").between(1, 5))
             .select("reservation_id", "rating", "created_at")
             .join(reach, "reservation_id"))
    rollup = (rated.groupBy("hotel_id", month_of("created_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_feedback"), F.sum("rating").alias("rating_sum")))
    return _rollup(rollup, "hotel_rating_by_month", output, checkpoint, trigger)


def stream_hotel_rating_by_month(spark: SparkSession, root: str, output: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "stream_hotel_rating_by_month", output, checkpoint)
    result = _run(start_hotel_rating_by_month(spark, root, output, checkpoint), spark, output)
    return result.select("hotel_id", "month", "n_feedback",
                         (F.col("rating_sum") / F.col("n_feedback")).alias("avg_rating"))


def start_daily_bookings(spark: SparkSession, root: str, output: str, checkpoint: str,
                         trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Bookings, booked value, guests and cancellations per booking date."""
    rows = table_stream(spark, root, "reservation").filter(F.col("created_at").isNotNull())
    daily = (rows.groupBy(F.col("created_at").cast("date").alias("booking_date"))
             .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_cost").alias("booked_value"),
                  F.sum("guest_count").alias("guests"), F.count_if(F.col("status") == "canceled").alias("canceled")))
    return _rollup(daily, "daily_bookings", output, checkpoint, trigger)


def stream_daily_bookings(spark: SparkSession, root: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "stream_daily_bookings", output, checkpoint)
    result = _run(start_daily_bookings(spark, root, output, checkpoint), spark, output)
    return result.select("booking_date", "bookings", F.col("booked_value").cast("decimal(20,2)").alias("booked_value"),
                         F.col("guests").cast("bigint").alias("guests"), "canceled")


def start_incremental_load(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           max_files: int | None = None, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append raw reservation files from ``landing`` to the typed table, each file exactly once.

    Files are read with the declared schema (no inference) and written
    unchanged; the file sink's commit log and the checkpoint make a restart
    neither lose nor repeat a file.
    """
    rows = spark.readStream.schema(SCHEMAS["reservation"])
    if max_files:
        rows = rows.option("maxFilesPerTrigger", max_files)
    return (rows.parquet(landing).writeStream.queryName("reservation_incremental_load").format("parquet")
            .outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def stream_incremental_load(spark: SparkSession, landing: str, output: str | None = None,
                            checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    output, checkpoint = _locations(spark, "stream_incremental_load", output, checkpoint)
    return _run(start_incremental_load(spark, landing, output, checkpoint, max_files), spark, output).select(
        *SCHEMAS["reservation"].fieldNames())


def start_all(spark: SparkSession, root: str, output_root: str, checkpoint_root: str, landing: str | None = None,
              trigger: dict = AVAILABLE_NOW) -> dict[str, StreamingQuery]:
    """Start every stream over the tables in ``root``; each writes ``<output_root>/<name>``.

    Each query keeps its own checkpoint under ``checkpoint_root``, so any one
    can be stopped and restarted alone. The incremental load starts only when
    a ``landing`` folder is given.
    """
    starters = {
        "monthly_revenue": start_monthly_revenue,
        "payment_dedup": start_payment_dedup,
        "food_order_dedup": start_food_order_dedup,
        "hotel_rating_by_month": start_hotel_rating_by_month,
        "daily_bookings": start_daily_bookings,
    }
    queries = {name: start(spark, root, os.path.join(output_root, name), os.path.join(checkpoint_root, name),
                           trigger=trigger) for name, start in starters.items()}
    if landing is not None:
        queries["incremental_load"] = start_incremental_load(
            spark, landing, os.path.join(output_root, "incremental_load"),
            os.path.join(checkpoint_root, "incremental_load"), trigger=trigger)
    return queries


# Final results the streams must reach once all stored rows are consumed, as DuckDB SQL.
STREAM_PAYMENT_DEDUP_SQL = "SELECT DISTINCT * FROM payment"

STREAM_FOOD_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM food_order"

STREAM_DAILY_BOOKINGS_SQL = """
SELECT CAST(created_at AS DATE) AS booking_date, count(*) AS bookings,
       CAST(sum(total_cost) AS DECIMAL(20,2)) AS booked_value, CAST(sum(guest_count) AS BIGINT) AS guests,
       count(*) FILTER (WHERE status = 'canceled') AS canceled
FROM reservation WHERE created_at IS NOT NULL GROUP BY 1
"""

STREAM_HOTEL_RATING_BY_MONTH_SQL = """
WITH sh AS (SELECT DISTINCT l.reservation_id, o.hotel_id FROM overnight_room_reservation l
            JOIN overnight_room o ON o.room_id = l.room_id WHERE o.hotel_id IS NOT NULL)
SELECT sh.hotel_id, CAST(date_trunc('month', f.created_at) AS TIMESTAMP) AS month,
       count(*) AS n_feedback, avg(f.rating) AS avg_rating
FROM feedback f JOIN sh ON sh.reservation_id = f.reservation_id
WHERE f.created_at IS NOT NULL AND f.rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""

STREAM_INCREMENTAL_LOAD_SQL = "SELECT * FROM reservation"
