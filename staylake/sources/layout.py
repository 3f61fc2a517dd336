"""A stored layout that co-locates the stay-keyed tables.

Most reports join or aggregate reservations, payments, food orders, feedback
and the two room bridges on ``reservation_id``. Stored as catalog tables
bucketed (and sorted) by that key with one bucket count, those joins and
per-stay aggregations read matching buckets side by side and need no shuffle.
Dimension tables are stored plainly; adaptive execution broadcasts them when
they are measured to be small.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylake.schema import SCHEMAS, TABLES
from staylake.sources.tables import Tables

STAY_KEYED = ("reservation", "overnight_room_reservation", "meeting_room_reservation", "feedback", "payment",
              "food_order")


def save_clustered(db: Tables, database: str, buckets: int) -> None:
    """Store every table of ``db`` as a catalog table of ``database``, stay-keyed ones bucketed by reservation_id."""
    spark = db.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for t in TABLES:
        writer = db[t].select(*SCHEMAS[t].fieldNames()).write.mode("overwrite").format("parquet")
        if t in STAY_KEYED:
            writer = writer.bucketBy(buckets, "reservation_id").sortBy("reservation_id")
        writer.saveAsTable(f"{database}.{t}")


def read_clustered(spark: SparkSession, database: str) -> Tables:
    """A table bundle over the catalog tables written by ``save_clustered``."""
    return Tables(spark, **{t: spark.table(f"{database}.{t}") for t in TABLES})
