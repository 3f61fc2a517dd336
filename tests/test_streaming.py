"""Streaming jobs: results after two waves of arriving files equal the batch answer over all rows."""

import os

import pytest
from pyspark.sql import functions as F
from staylake.schema import SCHEMAS
from staylake.sources.tables import read_table, table_path
from staylake.streaming import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

SOURCE = "sf0.01"
TABLES = ("payment", "food_order", "feedback", "reservation", "overnight_room_reservation", "overnight_room")


def _land(spark, root, wave):
    """Append one wave of each table as new files; wave 1 repeats a slice of wave 0 (re-deliveries)."""
    for t in TABLES:
        rows = read_table(spark, data_dir(SOURCE), t)
        if t in ("overnight_room_reservation", "overnight_room"):
            if wave == 0:
                rows.write.parquet(table_path(root, t))
            continue
        key = F.col(SCHEMAS[t].fieldNames()[0])
        part = rows.filter(key % 2 == wave)
        if wave == 1:
            part = part.unionByName(rows.filter(key % 10 == 0))
        part.repartition(3).write.mode("append").parquet(table_path(root, t))


@pytest.fixture
def landed(spark, scratch_dir):
    root = os.path.join(scratch_dir, "source")
    return root


def _two_waves(spark, root, scratch_dir, run):
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _land(spark, root, 0)
    run(spark, root, out, ck)
    _land(spark, root, 1)
    return run(spark, root, out, ck)


def test_payment_dedup_stream_keeps_each_id_once(spark, scratch_dir, landed):
    result = _two_waves(spark, landed, scratch_dir, jobs.stream_payment_dedup)
    expected = read_table(spark, data_dir(SOURCE), "payment").dropDuplicates(["payment_id"])
    assert result.count() == result.select("payment_id").distinct().count()
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected))


def test_food_order_dedup_stream_keeps_each_id_once(spark, scratch_dir, landed):
    result = _two_waves(spark, landed, scratch_dir, jobs.stream_food_order_dedup)
    expected = read_table(spark, data_dir(SOURCE), "food_order").dropDuplicates(["order_id"])
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected))


def test_a_new_checkpoint_repeats_no_stored_payment(spark, scratch_dir, landed):
    _land(spark, landed, 0)
    out = os.path.join(scratch_dir, "out")
    first = jobs.stream_payment_dedup(spark, landed, out, os.path.join(scratch_dir, "lost")).count()
    _land(spark, landed, 1)
    result = jobs.stream_payment_dedup(spark, landed, out, os.path.join(scratch_dir, "new"))
    assert first < result.count() == read_table(spark, data_dir(SOURCE), "payment").select("payment_id").distinct().count()


def test_daily_bookings_stream_matches_batch(spark, scratch_dir, landed):
    result = _two_waves(spark, landed, scratch_dir, jobs.stream_daily_bookings)
    res = read_table(spark, landed, "reservation").filter(F.col("created_at").isNotNull())
    expected = res.groupBy(F.col("created_at").cast("date").alias("d")).agg(
        F.count(F.lit(1)), F.sum("total_cost").cast("decimal(20,2)"), F.sum("guest_count").cast("bigint"),
        F.count_if(F.col("status") == "canceled"))
    assert_same_rows(rows_of_spark(result), rows_of_spark(expected))


def test_hotel_rating_stream_matches_sql(spark, scratch_dir, landed):
    result = _two_waves(spark, landed, scratch_dir, jobs.stream_hotel_rating_by_month)
    con = duck(data_dir(SOURCE))
    con.execute(f"CREATE OR REPLACE VIEW feedback AS SELECT * FROM read_parquet('{table_path(landed, 'feedback')}/*.parquet')")
    sql = """
    WITH sh AS (SELECT DISTINCT l.reservation_id, o.hotel_id FROM overnight_room_reservation l
                JOIN overnight_room o ON o.room_id = l.room_id WHERE o.hotel_id IS NOT NULL)
    SELECT sh.hotel_id, CAST(date_trunc('month', f.created_at) AS TIMESTAMP), count(*), avg(f.rating)
    FROM feedback f JOIN sh ON sh.reservation_id = f.reservation_id
    WHERE f.created_at IS NOT NULL AND f.rating BETWEEN 1 AND 5 GROUP BY 1, 2"""
    assert_same_rows(rows_of_spark(result), rows_of_duck(con, sql))


def test_incremental_load_restart_loses_and_repeats_nothing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    rows = read_table(spark, data_dir(SOURCE), "reservation")
    rows.filter("reservation_id % 3 = 0").repartition(4).write.parquet(landing)
    first = jobs.stream_incremental_load(spark, landing, out, ck, max_files=1).count()
    rows.filter("reservation_id % 3 <> 0").repartition(5).write.mode("append").parquet(landing)
    result = jobs.stream_incremental_load(spark, landing, out, ck, max_files=2)
    assert first < result.count()
    assert_same_rows(rows_of_spark(result), rows_of_spark(rows))
