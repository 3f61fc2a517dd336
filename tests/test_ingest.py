"""Loaders: defaults, consecutive ids, all-or-nothing appends and cascading truncation."""

import datetime as dt
import decimal
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylake.plans import ingest
from staylake.schema import SCHEMAS, TABLES
from staylake.sources import Tables
from staylake.sources.storage import append_together, create_tables, scan_table
from tests.conftest import data_dir

AS_OF = "2026-11-15 12:00:00"


@pytest.fixture
def store(spark, scratch_dir):
    """A private copy of the smallest stored tables, safe to append to."""
    location = os.path.join(scratch_dir, "db")
    os.makedirs(location)
    for t in TABLES:
        folder = os.path.join(location, f"{t}.parquet")
        os.makedirs(folder)
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(folder, "part-0.parquet"))
    return location


def test_assign_ids_continue_after_max_in_order(spark):
    db = Tables.read(spark, data_dir("sf0.01"))
    order = ["created_at", "reservation_id", "rating", "feedback_response"]
    out = ingest.assign_ids(db.feedback, db.feedback.drop("feedback_id"), "feedback_id", order).toPandas()
    top = int(pd.read_parquet(os.path.join(data_dir("sf0.01"), "feedback.parquet")).feedback_id.max())
    assert sorted(out.feedback_id) == list(range(top + 1, top + 1 + len(out)))
    ranked = out.sort_values("feedback_id")
    expected = ranked.sort_values(order, na_position="last", kind="stable")
    assert list(ranked[order].astype(str).itertuples(index=False)) == \
        list(expected[order].astype(str).itertuples(index=False))


def test_assign_ids_start_at_one_on_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMAS["feedback"])
    batch = spark.createDataFrame([(3,), (1,), (2,)], "rating int")
    out = ingest.assign_ids(empty, batch, "feedback_id", ["rating"]).orderBy("feedback_id").collect()
    assert [(r.feedback_id, r.rating) for r in out] == [(1, 1), (2, 2), (3, 3)]


def test_apply_defaults_fills_only_omitted_columns(spark):
    rows = spark.createDataFrame([(None, 7)], "price_per_night decimal(10,2), room_id bigint")
    out = ingest.apply_defaults("overnight_room", rows, AS_OF).collect()[0]
    assert out.price_per_night is None and out.capacity == 2 and out.room_id == 7
    omitted = ingest.apply_defaults("overnight_room", spark.createDataFrame([(8,)], "room_id bigint")).collect()[0]
    assert omitted.price_per_night == decimal.Decimal("50.00")
    res = ingest.apply_defaults("reservation", spark.createDataFrame([(1,)], "user_id bigint"), AS_OF).collect()[0]
    assert res.status == "reserved" and res.created_at == dt.datetime(2026, 11, 15, 12)


def test_register_guests_accepts_and_writes(spark, store):
    db = Tables.read(spark, store)
    before = db.users.count()
    top = db.users.agg(F.max("user_id")).first()[0]
    # Made-up guests for the test.
    batch = spark.createDataFrame(
        [("Ann", None, "Doe", "ann.new@example.test", None), ("Bo", "K", "Li", "bo.new@example.test", "0123")],
        "first_name string, middle_name string, last_name string, email string, phone_number string")
    load = ingest.register_guests(db, batch, AS_OF, location=store)
    assert load.accepted
    new = sorted((r.user_id, r.email) for r in load.new_rows.collect())
    assert new == [(top + 1, "ann.new@example.test"), (top + 2, "bo.new@example.test")]
    assert Tables.read(spark, store).users.count() == before + 2


def test_register_guests_rejects_whole_batch(spark, store):
    db = Tables.read(spark, store)
    taken = db.users.filter(F.col("email").isNotNull()).first().email
    batch = spark.createDataFrame([("Cy", None, "Ng", "cy@example.test", None), ("Di", None, "Ro", taken, None)],
                                  "first_name string, middle_name string, last_name string, email string, "
                                  "phone_number string")
    before = db.users.count()
    load = ingest.register_guests(db, batch, AS_OF, location=store)
    assert not load.accepted and "exists:email" in load.problems
    assert Tables.read(spark, store).users.count() == before


def test_add_feedback_rejects_out_of_range_rating(spark, store):
    db = Tables.read(spark, store)
    stay = db.reservation.first().reservation_id
    batch = spark.createDataFrame([(stay, "fine", 5), (stay, "odd", 6)],
                                  "reservation_id bigint, feedback_response string, rating int")
    before = db.feedback.count()
    load = ingest.add_feedback(db, batch, AS_OF, location=store)
    assert not load.accepted
    assert Tables.read(spark, store).feedback.count() == before


def test_add_feedback_defaults_time_and_keeps_explicit_null(spark, store):
    db = Tables.read(spark, store)
    stay = db.reservation.first().reservation_id
    omitted = spark.createDataFrame([(stay, "great", 5)], "reservation_id bigint, feedback_response string, rating int")
    load = ingest.add_feedback(db, omitted, AS_OF)
    assert load.accepted and load.new_rows.first().created_at == dt.datetime(2026, 11, 15, 12)
    explicit = spark.createDataFrame([(stay, "great", 5, None)],
                                     "reservation_id bigint, feedback_response string, rating int, created_at timestamp_ntz")
    assert ingest.add_feedback(db, explicit, AS_OF).new_rows.first().created_at is None


def test_book_stays_links_new_ids(spark, store):
    db = Tables.read(spark, store)
    user = db.users.first().user_id
    rooms = [r.room_id for r in db.overnight_room.limit(2).collect()]
    top = db.reservation.agg(F.max("reservation_id")).first()[0]
    batch = spark.createDataFrame(
        [(user, dt.datetime(2027, 2, 1, 14), dt.datetime(2027, 2, 3, 11), decimal.Decimal("300.00"), 2,
          [rooms[0], rooms[1], rooms[1]])],
        "user_id bigint, check_in_date timestamp_ntz, check_out_date timestamp_ntz, total_cost decimal(10,2), "
        "guest_count int, room_ids array<bigint>")
    links = ingest.book_stays(db, batch, AS_OF, location=store).collect()
    assert sorted(r.room_id for r in links) == sorted([rooms[0], rooms[1], rooms[1]])
    assert {r.reservation_id for r in links} == {top + 1}
    after = Tables.read(spark, store)
    assert after.overnight_room_reservation.filter(F.col("reservation_id") == top + 1).count() == 3
    assert after.reservation.filter(F.col("reservation_id") == top + 1).first().status == "reserved"


def test_book_stays_unknown_room_writes_nothing(spark, store):
    db = Tables.read(spark, store)
    before = db.reservation.count()
    batch = spark.createDataFrame(
        [(None, dt.datetime(2027, 2, 1, 14), dt.datetime(2027, 2, 3, 11), None, 2, [10 ** 12])],
        "user_id bigint, check_in_date timestamp_ntz, check_out_date timestamp_ntz, total_cost decimal(10,2), "
        "guest_count int, room_ids array<bigint>")
    assert ingest.book_stays(db, batch, AS_OF, location=store).count() == 0
    assert Tables.read(spark, store).reservation.count() == before


def test_a_load_into_two_tables_that_stops_between_them_is_not_seen(spark, store):
    db = Tables.read(spark, store)
    stays, links = db.reservation.limit(3), db.overnight_room_reservation.limit(3)
    failing = links.withColumn("room_id", F.raise_error(F.lit("stopped")).cast("bigint"))
    before = db.reservation.count(), db.overnight_room_reservation.count()

    def counts():
        after = Tables.read(spark, store)
        return after.reservation.count(), after.overnight_room_reservation.count()

    with pytest.raises(Exception, match="stopped"):
        append_together({"reservation": stays, "overnight_room_reservation": failing}, store)
    assert counts() == before
    append_together({"reservation": stays, "overnight_room_reservation": links}, store)
    assert counts() == (before[0] + 3, before[1] + 3)
    ingest.truncate_cascade(Tables.read(spark, store), ("reservation",), location=store)
    assert counts() == (0, 0)


def test_load_hotels_packs_address(spark, store):
    db = Tables.read(spark, store)
    batch = spark.createDataFrame([("Harbor Test #900", None, None, None, None)],
                                  "name string, street string, city string, country string, branch_manager_id bigint")
    load = ingest.load_hotels(db, batch)
    row = load.new_rows.first()
    assert load.accepted and row.hotel_address is not None and row.hotel_address.city is None


def test_truncate_cascade_default(spark, store):
    db = Tables.read(spark, store)
    out = {r.table_name: r.n_rows for r in ingest.truncate_cascade(db, location=store).collect()}
    emptied = {"reservation", "overnight_room_reservation", "meeting_room_reservation", "feedback", "payment",
               "food_order"}
    assert {t for t, n in out.items() if n == 0} >= emptied
    assert out["users"] > 0 and out["hotel"] > 0
    after = Tables.read(spark, store)
    assert after.payment.count() == 0 and after.payment.schema == SCHEMAS["payment"]
    assert after.users.count() == out["users"]


def test_bulk_load_reports_acceptance(spark, store):
    db = Tables.read(spark, store)
    ok = spark.createDataFrame([(1, "9901", decimal.Decimal("80.00"), "suite")],
                               "hotel_id bigint, room_number string, price_per_night decimal(10,2), room_type string")
    row = ingest.bulk_load(db, "overnight_room", ok, AS_OF, location=store).first()
    assert row.accepted and row.rows_after == db.overnight_room.count() + 1
    bad = spark.createDataFrame([(1, "9902", decimal.Decimal("-1.00"), "Suite")],
                                "hotel_id bigint, room_number string, price_per_night decimal(10,2), room_type string")
    row = ingest.bulk_load(Tables.read(spark, store), "overnight_room", bad, AS_OF).first()
    assert not row.accepted


def test_scan_table_checks_stored_schema(spark, scratch_dir):
    create_tables(spark, scratch_dir)
    assert scan_table(spark, scratch_dir, "reservation").schema == SCHEMAS["reservation"]
    broken = os.path.join(scratch_dir, "broken")
    spark.createDataFrame([(1,)], "reservation_id int").write.parquet(os.path.join(broken, "reservation.parquet"))
    with pytest.raises(ValueError):
        scan_table(spark, broken, "reservation")


def test_bulk_load_rejects_values_that_do_not_convert(spark, store):
    db = Tables.read(spark, store)
    bad = spark.createDataFrame([("1", "9903", "eighty", "suite")],
                                "hotel_id string, room_number string, price_per_night string, room_type string")
    row = ingest.bulk_load(db, "overnight_room", bad, AS_OF, location=store).first()
    assert not row.accepted and row.rows_after == db.overnight_room.count()


def test_scan_table_checks_every_file(spark, scratch_dir):
    rows = Tables.read(spark, data_dir("sf0.001")).reservation
    folder = os.path.join(scratch_dir, "reservation.parquet")
    rows.write.parquet(folder)
    assert scan_table(spark, scratch_dir).count() == rows.count()
    rows.limit(5).drop("status").write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="reservation.status is missing in"):
        scan_table(spark, scratch_dir)
