"""The bundle of the twelve hotel tables and how they are read.

A ``Tables`` bundle reads each table lazily, on first use, from
``<root>/<table>.parquet`` with its declared schema, so a report only lists
the files it needs and Catalyst prunes columns and pushes filters into the
Parquet scan. Any table can be replaced by a DataFrame, which is how tests and
loaders hand in their own rows.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable
from typing import TypeVar, cast

from pyspark.sql import DataFrame, SparkSession

from staylake.schema import SCHEMAS, TABLES
from staylake.sources.files import exists, size
from staylake.sources.runs import finished_runs


#: Compressed bytes that adaptive execution gives one task. Ids and dates take over twenty times as much when sorted and hashed.
PARTITION_BYTES = 4 << 20
PARTITION_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: Bytes of stored tables that one task reads. What it groups before a shuffle takes over ten times as much.
SPLIT_BYTES = 16 << 20
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
#: How many partitions a shuffle starts with before adaptive execution merges the small ones.
FIRST_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def work_in_small_parts(spark: SparkSession) -> None:
    """Keep tasks from reading more than SPLIT_BYTES of a table or PARTITION_BYTES of a shuffle; smaller settings stay."""
    for setting, most in ((PARTITION_SETTING, PARTITION_BYTES), (SPLIT_SETTING, SPLIT_BYTES)):
        number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", spark.conf.get(setting).lower()).groups()
        if int(number) << 10 * " kmgtp".index(unit or " ") > most:
            spark.conf.set(setting, str(most))


def start_with_enough_partitions(spark: SparkSession, root: str) -> None:
    """Let shuffles start with a partition for every PARTITION_BYTES of stored tables; a larger number stays.

    With a fixed number, the rows of one task would grow with the tables, as merging never splits a partition.
    """
    stored = sum(size(spark, path) for path in [*(table_path(root, table) for table in TABLES), loads_path(root)])
    number = spark.conf.get(FIRST_PARTITIONS_SETTING, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if stored > int(number) * PARTITION_BYTES:
        spark.conf.set(FIRST_PARTITIONS_SETTING, str(-(-stored // PARTITION_BYTES)))


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def loads_path(root: str) -> str:
    """Where loads into several tables at once are kept."""
    return os.path.join(root, "loads")


def table_parts(spark: SparkSession, root: str, table: str) -> list[str]:
    """The folder (or file) of a table, and those of finished loads that added to it along with other tables."""
    added = [table_path(run, table) for run in finished_runs(spark, loads_path(root))]
    return [table_path(root, table), *(path for path in added if exists(spark, path))]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table with its declared schema; no inference, no row changes."""
    return spark.read.schema(SCHEMAS[table]).parquet(*table_parts(spark, root, table))


class Tables:
    """Lazily read hotel tables, addressed as attributes (``db.reservation``)."""

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)
        self._given = frozenset(frames)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Tables":
        work_in_small_parts(spark)
        start_with_enough_partitions(spark, root)
        return cls(spark, root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for other DataFrames."""
        return Tables(self.spark, self.root, **{t: self._frames[t] for t in self._given} | frames)

    def stored(self) -> list[str]:
        """Tables that are read from the folder, not given as DataFrames."""
        return [t for t in TABLES if self.root is not None and t not in self._given]


F_ = TypeVar("F_", bound=Callable[..., DataFrame])


def job(fn: F_) -> F_:
    """Let a report take either a ``Tables`` bundle or ``(spark, root)``.

    ``report(db, ...)`` runs on the given bundle; ``report(spark, "/data/hotel", ...)``
    reads the tables stored under that folder first.
    """

    @functools.wraps(fn)
    def wrapper(first, *args, **kwargs):
        if isinstance(first, SparkSession):
            if not args:
                raise TypeError(f"{fn.__name__}(spark, root, ...) needs the folder of the tables")
            return fn(Tables.read(first, args[0]), *args[1:], **kwargs)
        return fn(first, *args, **kwargs)

    return cast(F_, wrapper)
