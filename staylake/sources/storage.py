"""Stored tables: creation, validated scans, appends and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from staylake.schema import SCHEMAS, TABLES
from staylake.sources.runs import finish_run, start_run
from staylake.sources.tables import loads_path, read_table, table_parts, table_path


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh private folder
    is made for this session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="staylake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's outputs under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "staylake-work", name, uuid.uuid4().hex)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder, cutting its lineage.

    Later uses see exactly the same rows, and a lost executor does not force
    recomputing the upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def create_tables(spark: SparkSession, location: str) -> DataFrame:
    """Create the twelve tables, empty and typed, replacing what is stored there; returns row counts."""
    for t in TABLES:
        spark.createDataFrame([], SCHEMAS[t]).write.mode("overwrite").parquet(table_path(location, t))
    return spark.createDataFrame([(t, 0) for t in TABLES], "table_name string, n_rows bigint")


def scan_table(spark: SparkSession, root: str, table: str = "reservation") -> DataFrame:
    """Read one stored table with its declared schema, every row as stored.

    Fails when any stored file misses a declared column or holds it with another type, instead of silently reading
    nulls. A distributed job reads the schema at the end of every file first.
    """
    rows = read_table(spark, root, table)
    faults = schema_faults(rows, SCHEMAS[table]).limit(5).collect()
    if faults:
        raise ValueError("; ".join(f"{table}.{f.column} is {f.stored or 'missing'} in {f.file}" for f in faults))
    return rows


def schema_faults(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """Declared columns that a Parquet file behind `rows` lacks (`stored` is null) or stores with another type."""
    files = [(file,) for file in rows.inputFiles()]
    expected = {f.name: f.dataType.simpleString() for f in declared.fields}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch.column(0).to_pylist():
                source, path = fs.FileSystem.from_uri(file)
                with source.open_input_file(path) as opened:
                    schema = from_arrow_schema(pq.read_schema(opened), prefer_timestamp_ntz=True)
                stored = {f.name: f.dataType.simpleString() for f in schema.fields}
                found += [{"file": file, "column": c, "stored": stored.get(c)} for c, kind in expected.items() if stored.get(c) != kind]
            yield pa.RecordBatch.from_pylist(found, pa.schema([(c, pa.string()) for c in ("file", "column", "stored")]))

    spark = rows.sparkSession
    tasks = max(1, min(len(files), spark.sparkContext.defaultParallelism * 4))
    return (spark.createDataFrame(files, "file string").repartition(tasks)
            .mapInArrow(compare, "file string, column string, stored string"))


def append_rows(df: DataFrame, location: str, table: str) -> None:
    """Append rows to a stored table, columns in declared order."""
    df.select(*SCHEMAS[table].fieldNames()).write.mode("append").parquet(table_path(location, table))


def append_together(tables: dict[str, DataFrame], location: str) -> None:
    """Append rows to several stored tables: readers see all of them or, if the load stops on the way, none."""
    spark = next(iter(tables.values())).sparkSession
    run = start_run(spark, loads_path(location))
    for table, df in tables.items():
        df.select(*SCHEMAS[table].fieldNames()).write.parquet(table_path(run, table))
    finish_run(spark, run)


def empty_table(spark: SparkSession, location: str, table: str) -> None:
    """Replace a stored table by an empty one with the same schema."""
    for path in table_parts(spark, location, table):
        spark.createDataFrame([], SCHEMAS[table]).write.mode("overwrite").parquet(path)


# The stored reservation rows, unchanged, as DuckDB SQL.
RESERVATION_SCAN_SQL = "SELECT * FROM reservation"
