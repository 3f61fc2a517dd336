"""Outputs that appear as a whole or not at all.

A job that writes several tables, or replaces what an earlier run stored, writes into a folder of its own and marks it
as finished at the end. Readers take finished runs only, so they never see half a result, and a run that stopped leaves
no trace in what they read. Earlier runs stay where they are. One writer at a time is assumed for each location.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from staylake.sources.files import children, exists, make_dir, touch

_PREFIX = "run-"
_FINISHED = "_FINISHED"


def all_runs(spark: SparkSession, location: str) -> list[str]:
    """Folders of all runs at a location, oldest first."""
    names = [name for name in children(spark, location) if name.startswith(_PREFIX)]
    return [posixpath.join(location, name) for name in sorted(names, key=lambda name: int(name[len(_PREFIX):]))]


def is_finished(spark: SparkSession, run: str) -> bool:
    return exists(spark, posixpath.join(run, _FINISHED))


def start_run(spark: SparkSession, location: str) -> str:
    """A new folder after all others at the location."""
    known = all_runs(spark, location)
    number = int(posixpath.basename(known[-1])[len(_PREFIX):]) + 1 if known else 1
    run = posixpath.join(location, f"{_PREFIX}{number:06d}")
    make_dir(spark, run)
    return run


def finish_run(spark: SparkSession, run: str) -> None:
    """Make a run visible to readers."""
    touch(spark, posixpath.join(run, _FINISHED))


def finished_runs(spark: SparkSession, location: str) -> list[str]:
    """Folders of finished runs, oldest first."""
    return [run for run in all_runs(spark, location) if is_finished(spark, run)]


def latest_run(spark: SparkSession, location: str) -> str:
    """The last finished run; an error if there is none."""
    runs = finished_runs(spark, location)
    if not runs:
        raise FileNotFoundError(f"no finished run in {location}")
    return runs[-1]
