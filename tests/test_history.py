"""States kept from exports against a plain walk over random exports, made up for the test."""

import datetime as dt
import random

import pytest

from staylake.sources.history import apply_export, read_history
from staylake.sources.runs import start_run

SCHEMA = "id long, status string, cost double"


def walked(exports):
    """(row, valid_from, valid_to) of every unbroken run of exports that show a row."""
    found, current = [], {}
    for date, rows in exports:
        for row in [row for row in current if row not in rows]:
            found.append((*row, current.pop(row), date))
        for row in rows:
            current.setdefault(row, date)
    return {*found, *((*row, since, None) for row, since in current.items())}


def test_history_matches_a_walk_over_all_exports(spark, scratch_dir):
    rng = random.Random(5)
    exports = []
    for k in range(5):
        rows = {(i, rng.choice(["reserved", "Reserved", None]), rng.choice([1.0, None])) for i in rng.sample(range(12), 9)}
        exports.append((dt.date(2026, 1 + k, 1), list({row[0]: row for row in rows}.values())))
    for k, (date, rows) in enumerate(exports):
        start_run(spark, scratch_dir)  # an attempt that stopped
        for _ in range(2):
            apply_export(spark.createDataFrame(rows + rows[:2], SCHEMA), date, scratch_dir)
        found = [tuple(r) for r in read_history(spark, scratch_dir).collect()]
        assert len(found) == len(set(found)) and set(found) == walked(exports[: k + 1])


def test_an_older_export_is_refused_and_an_empty_one_ends_all(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_history(spark, scratch_dir)
    apply_export(spark.createDataFrame([(1, "reserved", 2.0)], SCHEMA), "2026-02-01", scratch_dir)
    with pytest.raises(ValueError, match="older"):
        apply_export(spark.createDataFrame([], SCHEMA), "2026-01-01", scratch_dir)
    apply_export(spark.createDataFrame([], SCHEMA), "2026-03-01", scratch_dir)
    assert [tuple(r)[3:] for r in read_history(spark, scratch_dir).collect()] == [(dt.date(2026, 2, 1), dt.date(2026, 3, 1))]
