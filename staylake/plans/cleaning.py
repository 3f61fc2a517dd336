"""Load raw tables into typed clean tables, quarantining rows that break a declared rule.

Tables are processed parents first. In each table identical copies collapse
to one row; then every remaining row is tested against the table's rules in a
fixed order, and the first rule it breaks is recorded: a null primary key or
one shared with a different row, a missing required value, a range, label or
length violation, a unique clash (all holders are bad), or a reference that
the kept rows of the parent table do not resolve (so a quarantined parent
quarantines its children). Kept rows are stored unchanged; bad rows go to one
quarantine table as JSON with the table name and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.functions.rules import row_rules
from staylake.schema import PRIMARY_KEYS, REFERENCES, SCHEMAS, TABLES, UNIQUE_RULES
from staylake.sources import Tables, job
from staylake.sources.runs import finish_run, latest_run, start_run
from staylake.sources.storage import work_dir
from staylake.sources.tables import read_table, table_path

STATS_SCHEMA = "table_name string, rows_in bigint, rows_collapsed bigint, rows_quarantined bigint, rows_kept bigint"


def _spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_spread``, by which rows with null keys differ, so that they do not meet in one task."""
    unknown = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return rows.withColumn("_spread", F.when(unknown, F.xxhash64(*rows.columns)).otherwise(0))


def _distinct_rows(rows: DataFrame, key: str) -> DataFrame:
    """Collapse identical copies and add ``_pk_rows``, how many different rows hold the key.

    Copies share their key, so one shuffle on it serves both.
    """
    once = _spread(rows, [key]).repartition(key, "_spread").dropDuplicates()
    return once.withColumn("_pk_rows", F.count(F.lit(1)).over(Window.partitionBy(key, "_spread"))).drop("_spread")


def _flag(rows: DataFrame, keys: list[str], flagged: DataFrame, name: str) -> DataFrame:
    """Mark rows whose keys are flagged. Null keys match nothing."""
    return _spread(rows, keys).join(flagged.select(*keys, F.lit(0).cast("long").alias("_spread"), F.lit(True).alias(name)),
                       [*keys, "_spread"], "left").drop("_spread")


def first_broken_rule(table: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Collapse identical copies and add ``_rule``: the first declared rule a row breaks, or null."""
    checks: list[tuple[Column, str]] = []
    key = PRIMARY_KEYS.get(table)
    rows = _distinct_rows(rows, key) if key else rows.dropDuplicates()
    if key:
        checks.append((F.col(key).isNull() | (F.col("_pk_rows") > 1), "primary_key"))
    checks += [(r.bad, r.label) for r in row_rules(table)]
    for i, (t, rule, cols) in enumerate(UNIQUE_RULES):
        if t == table:
            present = rows.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            clash = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            rows = _flag(rows, list(cols), clash, f"_uq{i}")
            checks.append((F.col(f"_uq{i}").isNotNull(), rule))
    for i, r in enumerate(REFERENCES):
        if r.table == table:
            parent_keys = kept[r.parent].select(F.col(r.parent_column).alias(r.column)).distinct()
            rows = _flag(rows, [r.column], parent_keys, f"_fk{i}")
            checks.append((F.col(r.column).isNotNull() & F.col(f"_fk{i}").isNull(), r.name))
    rule = F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in checks]) if checks else F.lit(None)
    return rows.withColumn("_rule", rule.cast("string")).select(*SCHEMAS[table].fieldNames(), "_rule")


@job
def clean_and_load(db: Tables, output: str | None = None) -> DataFrame:
    """Split every raw table into kept and quarantined rows, parents before children.

    Each run writes a folder of its own in `output`, with typed tables of the kept rows and one quarantine table. It
    counts once it is finished, so a run that stops is as if it had never been, and a rerun leaves nothing of an earlier
    one behind; `clean_tables` and `quarantined` read the last finished run. Children are checked against their parents'
    kept rows. Returns one row of counts per table.
    """
    spark = db.spark
    run = start_run(spark, output or work_dir(spark, "clean_and_load"))
    kept: dict[str, DataFrame] = {}
    stats = []
    for table in TABLES:
        # Judged once and stored, because the kept rows, the bad rows and the counts all need it.
        judging = f"{run}/judged/{table}"
        first_broken_rule(table, db[table], kept).write.parquet(judging)
        judged = spark.read.schema(_judged_schema(table)).parquet(judging)
        judged.filter(F.col("_rule").isNull()).drop("_rule").write.parquet(table_path(f"{run}/clean", table))
        (judged.filter(F.col("_rule").isNotNull())
         .select(F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
                 F.to_json(F.struct(*SCHEMAS[table].fieldNames())).alias("row"))
         .write.mode("append").partitionBy("table_name").parquet(f"{run}/quarantine"))
        counts = judged.agg(F.count(F.lit(1)).alias("distinct_rows"),
                            F.count_if(F.col("_rule").isNull()).alias("kept")).first()
        kept[table] = read_table(spark, f"{run}/clean", table)
        rows_in = db[table].count()
        stats.append((table, rows_in, rows_in - counts["distinct_rows"], counts["distinct_rows"] - counts["kept"],
                      counts["kept"]))
    finish_run(spark, run)
    return spark.createDataFrame(stats, STATS_SCHEMA)


def _judged_schema(table: str) -> T.StructType:
    return T.StructType([*SCHEMAS[table].fields, T.StructField("_rule", T.StringType())])


def clean_tables(spark: SparkSession, output: str) -> Tables:
    """The kept rows of the last finished clean load into `output`."""
    return Tables.read(spark, f"{latest_run(spark, output)}/clean")


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """The bad rows of the last finished clean load: table_name, the first broken rule, and the row as JSON."""
    return (spark.read.schema("rule string, row string, table_name string")
            .parquet(f"{latest_run(spark, output)}/quarantine").select("table_name", "rule", "row"))
