"""Clean loads keep only rows that pass every check, and every stored row is accounted for."""

import os

import pytest
from pyspark.sql import functions as F

from staylake.plans import cleaning, quality
from staylake.plans.snapshots import REPORTS, daily_report_snapshots
from staylake.sources import Tables
from tests.builders import db_of, food, hotel, stay
from tests.conftest import data_dir


def test_clean_tables_pass_all_checks(spark, scratch_dir):
    db = Tables.read(spark, data_dir("odd"))
    stats = {r.table_name: r for r in cleaning.clean_and_load(db, output=scratch_dir).collect()}
    assert len(stats) == 12
    for r in stats.values():
        assert r.rows_in == r.rows_collapsed + r.rows_quarantined + r.rows_kept
    assert stats["payment"].rows_collapsed > 0 and stats["users"].rows_quarantined > 0
    clean = cleaning.clean_tables(spark, scratch_dir)
    assert quality.integrity_report(clean).count() == 0
    assert cleaning.quarantined(spark, scratch_dir).count() == sum(r.rows_quarantined for r in stats.values())
    # A load of clean tables leaves nothing of the earlier quarantine.
    again = cleaning.clean_and_load(clean, output=scratch_dir).collect()
    assert all(r.rows_in == r.rows_kept for r in again) and cleaning.quarantined(spark, scratch_dir).count() == 0


def test_copies_and_shared_keys_are_found_in_one_shuffle(spark, capsys):
    orders = [food(1, 1, 5, None), food(1, 1, 5, None), food(2, 1, 5, None), food(2, 1, 6, None), food(None, 1, 5, None)]
    db = db_of(spark, food_order=orders, reservation=[stay(1, 1, "2026-01-01", "2026-01-02")])
    judged = cleaning.first_broken_rule("food_order", db.food_order, {"reservation": db.reservation})
    assert sorted((r.order_id or 0, r._rule) for r in judged.collect()) == [(0, "primary_key"), (1, None), (2, "primary_key"), (2, "primary_key")]
    judged.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("hashpartitioning(order_id") == 1


def test_clean_and_load_rerun_is_stable(spark, scratch_dir):
    db = Tables.read(spark, data_dir("sf0.001"))
    first = sorted(cleaning.clean_and_load(db, output=scratch_dir).collect())
    second = sorted(cleaning.clean_and_load(Tables.read(spark, data_dir("sf0.001")), output=scratch_dir).collect())
    assert first == second


def test_a_stopped_load_is_not_read(spark, scratch_dir):
    db = db_of(spark, hotel=[hotel(1, "One")])
    cleaning.clean_and_load(db, output=scratch_dir)
    late = db.replace(hotel=db.hotel.limit(0), food_order=failing_orders(spark))
    with pytest.raises(Exception, match="stopped"):
        cleaning.clean_and_load(late, output=scratch_dir)
    assert cleaning.clean_tables(spark, scratch_dir).hotel.count() == 1


def failing_orders(spark):
    """An order whose reading fails, to stop a job at the last table."""
    return db_of(spark, food_order=[food(1, 1, 5, None)]).food_order.withColumn(
        "order_details", F.raise_error(F.lit("stopped")).cast("string"))


def test_snapshots_resume_and_count(spark, scratch_dir):
    db = Tables.read(spark, data_dir("sf0.001"))
    out = daily_report_snapshots(db, output=scratch_dir)
    counts = {r.report_name: r.n_rows for r in out.collect()}
    assert set(counts) == {name for name, _, _ in REPORTS}
    for name, report, takes_clock in REPORTS:
        assert counts[name] == (report(db, as_of="2026-11-15 12:00:00") if takes_clock else report(db)).count()
    again = {r.report_name: r.n_rows for r in daily_report_snapshots(db, output=scratch_dir).collect()}
    assert again == counts
