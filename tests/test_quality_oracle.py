"""Integrity checks against DuckDB SQL over the stored (dirty) tables."""

import os

import pytest
from pyspark.sql import functions as F

from staylake.plans import quality
from staylake.sources import Tables
from tests.builders import db_of
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_ranges, quality.CHECK_RANGES_SQL),
    (quality.check_enums, quality.CHECK_ENUMS_SQL),
    (quality.check_type_bounds, quality.CHECK_TYPE_BOUNDS_SQL),
    (quality.integrity_report, quality.INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("check,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, scale, check, sql):
    folder = data_dir(scale)
    actual = rows_of_spark(check(Tables.read(spark, folder)))
    expected = rows_of_duck(duck(folder), sql)
    assert_same_rows(actual, expected)


def test_report_is_stored_by_run_date_and_rerun_replaces_that_date(spark, scratch_dir):
    out = os.path.join(scratch_dir, "integrity")
    dirty = Tables.read(spark, data_dir("odd"))
    first = quality.integrity_report(dirty, output=out, run_date="2026-11-14").count()
    quality.integrity_report(Tables.read(spark, data_dir("sf0.001")), output=out, run_date="2026-11-15")
    again = quality.integrity_report(Tables.read(spark, data_dir("sf0.001")), output=out, run_date="2026-11-15")
    stored = quality.stored_reports(spark, out)
    per_day = {str(r.run_date): r["count"] for r in stored.groupBy("run_date").count().collect()}
    assert per_day == {"2026-11-14": first, "2026-11-15": again.count()}


def test_repaired_tables_leave_no_old_violations(spark, scratch_dir):
    out = os.path.join(scratch_dir, "integrity")
    assert quality.integrity_report(db_of(spark), output=out, run_date="2026-11-13").count() == 0
    broken = db_of(spark, payment=[{"payment_id": 1, "payment_method": "shells"}])
    assert quality.integrity_report(broken, output=out, run_date="2026-11-14").count() == 1
    assert quality.integrity_report(db_of(spark), output=out, run_date="2026-11-14").count() == 0
    assert quality.stored_reports(spark, out).count() == 0


def test_a_stopped_report_changes_nothing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "integrity")
    broken = db_of(spark, payment=[{"payment_id": 1, "payment_method": "shells"}])
    quality.integrity_report(broken, output=out, run_date="2026-11-14")
    failing = broken.replace(payment=broken.payment.withColumn("payment_method", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        quality.integrity_report(failing, output=out, run_date="2026-11-14")
    assert quality.stored_reports(spark, out).count() == 1
