"""Integrity checks of the declared schema, run as data-quality jobs.

Parquet tables enforce no keys, uniqueness, references or checks, so each
declared rule becomes a distributed job that returns its violations as
(table_name, constraint_name, value, n_rows). Every check groups on the
offending value with map-side partial aggregation, so only one row per
distinct violating value is shuffled, and reference checks reduce the child
to distinct values before the anti-join with the parent keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.rules import row_rules
from staylake.schema import ENUMS, PRIMARY_KEYS, RANGES, REFERENCES, REQUIRED, TABLES, TEXT_LIMITS, UNIQUE_RULES
from staylake.sources import Tables, job
from staylake.sources.files import children
from staylake.sources.runs import finish_run, finished_runs, latest_run, start_run
from staylake.sources.storage import work_dir

VIOLATION_COLUMNS = ("table_name", "constraint_name", "value", "n_rows")

# Parent keys of the declared references, numbered so that reference values carry a small tag.
PARENT_KEYS = sorted({(r.parent, r.parent_column) for r in REFERENCES})
PARENT_CODE = {pk: i for i, pk in enumerate(PARENT_KEYS)}


def _violations(df: DataFrame, table: str, rule: str | Column, value: Column) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return (df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), rule_col.alias("constraint_name"), "value", "n_rows"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are null or held by two or more rows (identical copies included).

    Rows are grouped on the raw key; only the violating keys are formatted as text.
    """
    counted = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.filter(F.col("_key").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
                    F.col("_key").cast("string").alias("value"), "n_rows"))


def unique_violations(df: DataFrame, table: str, rule: str, cols: tuple[str, ...]) -> DataFrame:
    """Values of a unique rule held by two or more rows; rows with a null in the rule never clash.

    Rows are grouped on the rule's own columns; only clashing values are formatted as text.
    """
    present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    counted = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
    value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("constraint_name"),
                          value.alias("value"), "n_rows")


def not_null_violations(df: DataFrame, table: str, cols: tuple[str, ...]) -> DataFrame:
    """Null counts of required columns, one row per column that holds a null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], list(cols), "value", "n_rows")
    return (long.filter(F.col("n_rows") > 0)
            .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("constraint_name"),
                    "value", F.col("n_rows").cast("bigint").alias("n_rows")))


def row_rule_violations(df: DataFrame, table: str, check: str) -> list[DataFrame]:
    """Offending values, with their row counts, of the table's row rules of one check."""
    return [_violations(df.filter(r.bad), table, r.constraint_name, r.value)
            for r in row_rules(table) if r.check == check]


@job
def check_primary_keys(db: Tables) -> DataFrame:
    """Null or repeated primary-key values in the ten keyed tables."""
    return _union([primary_key_violations(db[t], t, k) for t, k in PRIMARY_KEYS.items()])


@job
def check_unique(db: Tables) -> DataFrame:
    """Values breaking the unique rules on e-mail, phone, hotel name and room number within a hotel."""
    return _union([unique_violations(db[t], t, rule, cols) for t, rule, cols in UNIQUE_RULES])


@job
def check_not_null(db: Tables) -> DataFrame:
    """Null counts of the fourteen required columns."""
    return _union([not_null_violations(db[t], t, cols) for t, cols in REQUIRED.items()])


@job
def check_foreign_keys(db: Tables) -> DataFrame:
    """Reference values, over all fifteen declared references, that match no parent row.

    The distinct values of every reference into one parent are unioned and
    anti-joined with that parent's keys once.
    """
    parts = []
    parents = PARENT_KEYS
    for parent, parent_column in parents:
        values = _union([
            db[r.table].filter(F.col(r.column).isNotNull())
            .groupBy(F.col(r.column).alias("_ref")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(r.table).alias("table_name"), F.lit(r.name).alias("constraint_name"), "_ref", "n_rows")
            for r in REFERENCES if (r.parent, r.parent_column) == (parent, parent_column)])
        keys = db[parent].select(F.col(parent_column).alias("_ref"), F.lit(True).alias("_found"))
        # Outer join kept to unmatched rows, so the parent is read once, not once per child table.
        parts.append(values.join(keys, "_ref", "left").filter(F.col("_found").isNull())
                     .select("table_name", "constraint_name", F.col("_ref").cast("string").alias("value"), "n_rows"))
    return _union(parts)


@job
def check_ranges(db: Tables) -> DataFrame:
    """Negative prices and rates, and ratings outside one to five."""
    return _union([v for t in TABLES for v in row_rule_violations(db[t], t, "ranges")])


@job
def check_enums(db: Tables) -> DataFrame:
    """Labels outside the declared lists of the six enumerated columns (exact match)."""
    return _union([v for t in TABLES for v in row_rule_violations(db[t], t, "enums")])


@job
def check_type_bounds(db: Tables) -> DataFrame:
    """Text values longer than their declared character limits (trailing blanks ignored)."""
    return _union([v for t in TABLES for v in row_rule_violations(db[t], t, "type_bounds")])


CHECKS = (
    ("primary_keys", check_primary_keys),
    ("unique", check_unique),
    ("not_null", check_not_null),
    ("foreign_keys", check_foreign_keys),
    ("ranges", check_ranges),
    ("enums", check_enums),
    ("type_bounds", check_type_bounds),
)


def _table_candidates(df: DataFrame, table: str, references: bool) -> DataFrame | None:
    """One pass over a table: every (check, rule, value) a row may contribute, counted per value.

    Without ``references``: primary-key and unique values are emitted for every
    row (kept later when shared) and row-level rules (required, range, label,
    length) only when broken. With ``references``: non-null reference values
    with their parent table, for a later anti-join. The two passes read
    disjoint columns, and each column is read once whatever the number of
    rules on it.
    """
    cands: list[Column] = []

    def emit(when: Column, check: str, rule: str, value: Column, parent: int | None = None,
             numeric: bool = False) -> None:
        # Numeric keys travel as bigint in ``ref`` and are formatted as text only after counting.
        ref = value.cast("bigint") if numeric else F.lit(None).cast("bigint")
        text = F.lit(None).cast("string") if numeric else value.cast("string")
        cands.append(F.when(when, F.struct(F.lit(check).alias("check"), F.lit(rule).alias("constraint_name"),
                                           text.alias("value"), ref.alias("ref"),
                                           F.lit(parent).cast("int").alias("parent"))))

    key = PRIMARY_KEYS.get(table)
    if references:
        for r in REFERENCES:
            if r.table == table:
                emit(F.col(r.column).isNotNull(), "foreign_keys", r.name, F.col(r.column),
                     PARENT_CODE[(r.parent, r.parent_column)], numeric=True)
    else:
        if key:
            emit(F.lit(True), "primary_keys", "primary_key", F.col(key), numeric=True)
        for t, rule, cols in UNIQUE_RULES:
            if t == table:
                present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
                emit(present, "unique", rule, F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))
        for r in row_rules(table):
            emit(r.bad, r.check, r.constraint_name, r.value)
    if not cands:
        return None
    exploded = df.select(F.explode(F.array(*cands)).alias("v")).filter(F.col("v").isNotNull()).select("v.*")
    return (exploded.groupBy("check", "constraint_name", "value", "ref", "parent")
            .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(table)))


@job
def all_violations(db: Tables) -> DataFrame:
    """All violations of all seven checks in one table, tagged by check.

    Each table is read in two narrow passes: its key, unique and row-level
    candidates are counted in one aggregation, its reference values in
    another. Shared keys and unique values are kept, broken row rules are kept
    as they are, and references are anti-joined once against the keys of all
    parent tables together.
    """
    rows = _union([c for c in (_table_candidates(db[t], t, False) for t in TABLES) if c is not None])
    keyed = F.col("check").isin("primary_keys", "unique")
    shared = (F.col("n_rows") > 1) | ((F.col("check") == "primary_keys") & F.col("ref").isNull())
    row_rules = rows.filter(~keyed | shared)
    refs = _union([c for c in (_table_candidates(db[t], t, True) for t in TABLES) if c is not None])
    parent_keys = _union([db[p].select(F.lit(PARENT_CODE[(p, c)]).cast("int").alias("parent"), F.col(c).alias("ref"),
                                       F.lit(True).alias("_found")) for p, c in PARENT_KEYS])
    # An outer join kept to unmatched rows: unlike an anti-join, the optimizer does not copy the
    # parent keys into every branch of the union of child tables.
    unmatched = (refs.join(parent_keys, ["parent", "ref"], "left").filter(F.col("_found").isNull())
                 .drop("_found"))
    formatted = F.coalesce(F.col("value"), F.col("ref").cast("string")).alias("value")
    return (row_rules.unionByName(unmatched)
            .select("check", "table_name", "constraint_name", formatted, "n_rows"))


@job
def integrity_report(db: Tables, output: str | None = None, run_date: str | dt.date | None = None) -> DataFrame:
    """Store all violations under `run_date` (default today) in `output`, and return what is stored for that date.

    Every run has a folder of its own, and the last finished one of a date counts. Running a date again thus replaces its
    report, also by an empty one, and a run that stops changes nothing.
    """
    day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date) if run_date else dt.date.today()
    output = output or work_dir(db.spark, "integrity_report")
    run = start_run(db.spark, f"{output}/run_date={day.isoformat()}")
    all_violations(db).write.parquet(f"{run}/violations")
    finish_run(db.spark, run)
    return stored_reports(db.spark, output).filter(F.col("run_date") == F.lit(day)).drop("run_date")


def stored_reports(spark: SparkSession, output: str) -> DataFrame:
    """The stored violations of all dates, each with its `run_date`."""
    days = [f"{output}/{name}" for name in children(spark, output) if name.startswith("run_date=")]
    runs = [f"{latest_run(spark, day)}/violations" for day in days if finished_runs(spark, day)]
    columns = "check string, table_name string, constraint_name string, value string, n_rows bigint, run_date date"
    if not runs:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("basePath", output).parquet(*runs)


def _sql_violations(table: str, rule_sql: str, value_sql: str, where: str, having: str = "") -> str:
    return (f"SELECT '{table}' AS table_name, {rule_sql} AS constraint_name, {value_sql} AS value, "
            f"count(*) AS n_rows FROM {table} WHERE {where} GROUP BY {value_sql}{having}")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS constraint_name, CAST({k} AS VARCHAR) AS value, "
    f"count(*) AS n_rows FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items())

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    _sql_violations(t, f"'{rule}'", " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols),
                    " AND ".join(f"{c} IS NOT NULL" for c in cols), " HAVING count(*) > 1")
    for t, rule, cols in UNIQUE_RULES)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null' AS constraint_name, '{c}' AS value, count(*) AS n_rows "
    f"FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"
    for t, cols in REQUIRED.items() for c in cols)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.table}' AS table_name, '{r.name}' AS constraint_name, CAST(c.{r.column} AS VARCHAR) AS value, "
    f"count(*) AS n_rows FROM {r.table} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}) GROUP BY c.{r.column}"
    for r in REFERENCES)

CHECK_RANGES_SQL = "\nUNION ALL\n".join(
    _sql_violations(t, f"'{rule}'", f"CAST({c} AS VARCHAR)",
                    f"{c} IS NOT NULL AND ({' OR '.join(x for x in [f'{c} < {lo}' if lo is not None else '', f'{c} > {hi}' if hi is not None else ''] if x)})")
    for t, rule, c, lo, hi in RANGES)

CHECK_ENUMS_SQL = "\nUNION ALL\n".join(
    _sql_violations(t, f"'enum:{c}'", c,
                    f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(x) for x in labels)})")
    for t, c, labels in ENUMS)

CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    _sql_violations(t, f"'varchar({n}):{c}'", c, f"length(rtrim({c}, ' ')) > {n}")
    for t, c, n in TEXT_LIMITS)

INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", * FROM ({sql})" for name, sql in (
        ("primary_keys", CHECK_PRIMARY_KEYS_SQL), ("unique", CHECK_UNIQUE_SQL),
        ("not_null", CHECK_NOT_NULL_SQL), ("foreign_keys", CHECK_FOREIGN_KEYS_SQL),
        ("ranges", CHECK_RANGES_SQL), ("enums", CHECK_ENUMS_SQL), ("type_bounds", CHECK_TYPE_BOUNDS_SQL)))
