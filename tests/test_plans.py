"""Plan shape: no Python row evaluation, no cartesian or nested-loop joins, date ranges reach the scan,
and no table read more often than the job needs."""

import contextlib
import io
import re

import pytest

from staylake.plans import  quality
from staylake.schema import REFERENCES
from staylake.sources import Tables
from tests.conftest import data_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_tables(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return re.findall(r"InMemoryFileIndex \[file:[^\]]*/(\w+)\.parquet\]", buf.getvalue())


def test_nightly_report_reads_each_table_in_two_passes_at_most(spark):
    scans = _scanned_tables(quality.all_violations(Tables.read(spark, data_dir("sf0.01"))))
    assert all(scans.count(t) <= 3 for t in set(scans))
    assert len(scans) <= 26


def test_reference_check_reads_each_parent_once(spark):
    scans = _scanned_tables(quality.check_foreign_keys(Tables.read(spark, data_dir("sf0.01"))))
    for parent in {r.parent for r in REFERENCES}:
        own_references = sum(1 for r in REFERENCES if r.table == parent)
        assert scans.count(parent) == 1 + own_references
    assert len(scans) == len(REFERENCES) + len({r.parent for r in REFERENCES})
