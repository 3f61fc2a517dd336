"""All-or-nothing loaders: defaults, consecutive ids, validation, then append.

A batch of any size is validated as a whole before anything is written. The
validation is a set of distributed jobs (filters, semi- and anti-joins and
partial aggregates) whose only output to the Spark driver is the list of
broken rules; one broken rule rejects the whole batch. Accepted rows are
numbered after the table's current maximum id and appended to the stored
table. Plain Parquet has no cross-table transaction, so a single writer per
table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import DEFAULT_AS_OF, ts_lit
from staylake.functions.rules import row_rules
from staylake.functions.text import rtrim_blanks
from staylake.operators.ids import consecutive_ids
from staylake.schema import (DEFAULTS, NOW, PRIMARY_KEYS, REFERENCES, SCHEMAS, SERIAL_IDS, TABLES, UNIQUE_RULES,
                             cascade_closure, columns)
from staylake.sources import Tables, job
from staylake.sources.storage import append_rows, append_together, empty_table


# ---------------------------------------------------------------- defaults and ids

def apply_defaults(table: str, rows: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Fill the columns a batch omits with their declared defaults; present columns keep their nulls.

    The clock columns default to ``as_of``; columns without a default become
    null. The result has every column of the table, in declared order,
    followed by the ``keep`` columns carried unchanged.
    """
    fields = {f.name: f.dataType for f in SCHEMAS[table].fields}
    defaults = DEFAULTS.get(table, {})
    out = []
    for name, dtype in fields.items():
        if name in rows.columns:
            # A value that does not convert becomes null here; the loaders report it and reject the batch.
            out.append(F.col(name).try_cast(dtype).alias(name))
        elif name in defaults:
            value = defaults[name]
            lit = ts_lit(as_of) if value is NOW else F.lit(value)
            out.append(lit.cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return rows.select(*out, *keep)


def ascending(cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def assign_ids(existing: DataFrame, batch: DataFrame, id_col: str, order: Sequence[str | Column]) -> DataFrame:
    """Number a batch max(existing id) + 1, + 2, ... in the given order (from 1 on an empty table)."""
    start = existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint") + 1).scalar()
    order_cols = [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order]
    numbered = consecutive_ids(batch.drop(id_col) if id_col in batch.columns else batch, order_cols, id_col, start)
    return numbered


# ---------------------------------------------------------------- validation

def problem(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.lit(name).alias("problem"))


def missing(batch: DataFrame, cols: Sequence[str]) -> list[DataFrame]:
    return [problem(batch.filter(F.col(c).isNull()), f"not_null:{c}") for c in cols]


def too_long(batch: DataFrame, limits: dict[str, int]) -> list[DataFrame]:
    return [problem(batch.filter(F.length(rtrim_blanks(F.col(c))) > n), f"varchar({n}):{c}")
            for c, n in limits.items()]


def repeated(batch: DataFrame, cols: Sequence[str]) -> list[DataFrame]:
    """Non-null values (or value tuples) held by two or more batch rows."""
    present = batch.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    dup = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return [problem(dup, f"repeated:{','.join(cols)}")]


def clashing(batch: DataFrame, stored: DataFrame, cols: Sequence[str]) -> list[DataFrame]:
    """Batch values (or tuples) that a stored row already holds; nulls never clash.

    The stored table is streamed past the batch's distinct values, which sit
    on the build side of the semi-join and are broadcast when they are small,
    so a small batch never shuffles the stored table.
    """
    values = batch.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).select(*cols).distinct()
    hits = stored.select(*cols).join(values, list(cols), "left_semi")
    return [problem(hits, f"exists:{','.join(cols)}")]


def unresolved(batch: DataFrame, col: str, parent: DataFrame, parent_col: str) -> list[DataFrame]:
    """Non-null batch references that no parent row holds (parent keys streamed past the batch values)."""
    values = batch.filter(F.col(col).isNotNull()).select(col).distinct()
    found = parent.select(F.col(parent_col).alias(col)).join(values, col, "left_semi")
    return [problem(values.join(found, col, "left_anti"), f"reference:{col}")]


def out_of_range(batch: DataFrame, col: str, low, high) -> list[DataFrame]:
    bad = F.lit(False)
    if low is not None:
        bad = bad | (F.col(col) < low)
    if high is not None:
        bad = bad | (F.col(col) > high)
    return [problem(batch.filter(F.col(col).isNotNull() & bad), f"range:{col}")]


def unconvertible(raw: DataFrame, table: str) -> list[DataFrame]:
    """Values that do not convert to the declared column type."""
    fields = {f.name: f.dataType for f in SCHEMAS[table].fields}
    out = []
    for c in raw.columns:
        if c in fields:
            bad = F.col(c).isNotNull() & F.col(c).try_cast(fields[c]).isNull()
            out.append(problem(raw.filter(bad), f"type:{c}"))
    return out


def broken_rules(problems: list[DataFrame]) -> list[str]:
    """Names of the rules some row breaks; one small result reaches the Spark driver."""
    if not problems:
        return []
    union = reduce(DataFrame.unionByName, problems)
    return sorted(r["problem"] for r in union.distinct().collect())


@dataclass
class Load:
    """Outcome of an all-or-nothing load."""

    table: str
    accepted: bool
    problems: list[str]
    new_rows: DataFrame
    result: DataFrame


def _finish(table: str, stored: DataFrame, new_rows: DataFrame, problems: list[DataFrame],
            location: str | None) -> Load:
    broken = broken_rules(problems)
    accepted = not broken
    new_rows = new_rows.select(*columns(table))
    if accepted and location is not None:
        append_rows(new_rows, location, table)
    result = stored.unionByName(new_rows) if accepted else stored
    return Load(table, accepted, broken, new_rows if accepted else new_rows.limit(0), result)


# ---------------------------------------------------------------- the loaders

GUEST_ORDER = ("email", "phone_number", "first_name", "middle_name", "last_name")


def register_guests(db: Tables, batch: DataFrame, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> Load:
    """Append new guests all or nothing, numbering them and stamping their registration time.

    Rejected when a name or e-mail is missing, a text is too long (trailing
    blanks ignored), or a non-null e-mail or phone repeats within the batch or
    matches a stored guest exactly.
    """
    rows = apply_defaults("users", batch, as_of)
    problems = (unconvertible(batch, "users") + missing(rows, ("first_name", "last_name", "email"))
                + too_long(rows, {"first_name": 50, "middle_name": 50, "last_name": 50, "email": 100,
                                  "phone_number": 20})
                + repeated(rows, ("email",)) + repeated(rows, ("phone_number",))
                + clashing(rows, db.users, ("email",)) + clashing(rows, db.users, ("phone_number",)))
    new_rows = assign_ids(db.users, rows, "user_id", GUEST_ORDER)
    return _finish("users", db.users, new_rows, problems, location)


def add_feedback(db: Tables, batch: DataFrame, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> Load:
    """Append feedback all or nothing; every rating must be 1 to 5 and every stay must exist.

    Whether the stay is completed is not checked. An omitted time becomes
    ``as_of``; an explicit null stays null.
    """
    rows = apply_defaults("feedback", batch, as_of)
    problems = (unconvertible(batch, "feedback") + missing(rows, ("rating",)) + out_of_range(rows, "rating", 1, 5)
                + unresolved(rows, "reservation_id", db.reservation, "reservation_id"))
    new_rows = assign_ids(db.feedback, rows, "feedback_id",
                          ("reservation_id", "created_at", "rating", "feedback_response"))
    return _finish("feedback", db.feedback, new_rows, problems, location)


def place_food_orders(db: Tables, batch: DataFrame, location: str | None = None) -> Load:
    """Append food orders all or nothing; details and time may be omitted (no clock default)."""
    rows = apply_defaults("food_order", batch)
    problems = (unconvertible(batch, "food_order")
                + unresolved(rows, "reservation_id", db.reservation, "reservation_id"))
    new_rows = assign_ids(db.food_order, rows, "order_id", ("reservation_id", "created_at", "amount", "order_details"))
    return _finish("food_order", db.food_order, new_rows, problems, location)


STAY_ORDER = ("user_id", "check_in_date", "check_out_date", "total_cost", "guest_count")


def _reservation_batch(db: Tables, batch: DataFrame, as_of, keep: Sequence[str] = ()
                       ) -> tuple[DataFrame, list[DataFrame]]:
    present = [c for c in STAY_ORDER if c in batch.columns]
    rows = apply_defaults("reservation", batch.select(*present, *keep), as_of, keep)
    rows = rows.withColumn("created_at", ts_lit(as_of)).withColumn("status", F.lit("reserved"))
    problems = (unconvertible(batch.select(*present), "reservation") + missing(rows, ("check_in_date", "check_out_date"))
                + unresolved(rows, "user_id", db.users, "user_id"))
    return rows, problems


def make_reservations(db: Tables, batch: DataFrame, as_of: str = DEFAULT_AS_OF,
                      location: str | None = None) -> Load:
    """Append stays all or nothing, status 'reserved' and booked at ``as_of``; availability is not checked."""
    rows, problems = _reservation_batch(db, batch, as_of)
    new_rows = assign_ids(db.reservation, rows, "reservation_id", STAY_ORDER)
    return _finish("reservation", db.reservation, new_rows, problems, location)


def link_reservation_rooms(db: Tables, batch: DataFrame, location: str | None = None) -> Load:
    """Append stay-to-bedroom links all or nothing; repeated links are kept, overlaps are not checked."""
    rows = apply_defaults("overnight_room_reservation", batch)
    problems = (unconvertible(batch, "overnight_room_reservation")
                + unresolved(rows, "reservation_id", db.reservation, "reservation_id")
                + unresolved(rows, "room_id", db.overnight_room, "room_id"))
    return _finish("overnight_room_reservation", db.overnight_room_reservation, rows, problems, location)


def book_stays(db: Tables, batch: DataFrame, as_of: str = DEFAULT_AS_OF, location: str | None = None) -> DataFrame:
    """Book stays with their bedrooms in one all-or-nothing step.

    ``batch`` holds the stay columns plus ``room_ids`` (array of bigint). The
    stays are numbered as new reservations and the links use those new ids.
    Nothing is written unless every stay and every room id is valid, and
    readers see both tables' new rows or neither. Returns one row per (new
    reservation, room id), repeated ids repeated; empty when rejected.
    """
    wanted = batch.withColumn("room_ids", F.col("room_ids").try_cast("array<bigint>"))
    rows, problems = _reservation_batch(db, wanted, as_of, keep=("room_ids",))
    rooms = rows.select(F.explode("room_ids").alias("room_id"))
    problems.append(problem(batch.filter(F.col("room_ids").isNotNull() & F.col("room_ids").try_cast("array<bigint>").isNull()),
                             "type:room_ids"))
    problems += missing(rooms, ("room_id",)) + unresolved(rooms, "room_id", db.overnight_room, "room_id")
    numbered = assign_ids(db.reservation, rows, "reservation_id", STAY_ORDER)
    links = numbered.select("reservation_id", "user_id", F.explode("room_ids").alias("room_id"))
    if broken_rules(problems):
        return links.limit(0)
    if location is not None:
        append_together({"reservation": numbered, "overnight_room_reservation": links}, location)
    return links


def load_hotels(db: Tables, batch: DataFrame, location: str | None = None) -> Load:
    """Append branches all or nothing, packing street, city and country into one address.

    Names must be present, at most 100 characters and new (in the batch and
    stored); city and country at most 255 characters; managers must exist.
    """
    flat = batch.select("name", "street", "city", "country",
                        F.col("branch_manager_id").try_cast("bigint").alias("branch_manager_id"))
    problems = (unconvertible(batch.select("name", "branch_manager_id"), "hotel") + missing(flat, ("name",)) + too_long(flat, {"name": 100, "city": 255, "country": 255})
                + repeated(flat, ("name",)) + clashing(flat, db.hotel, ("name",))
                + unresolved(flat, "branch_manager_id", db.users, "user_id"))
    rows = flat.select("name", F.struct("street", "city", "country").alias("hotel_address"), "branch_manager_id")
    new_rows = assign_ids(db.hotel, rows, "hotel_id", ("name",))
    return _finish("hotel", db.hotel, new_rows, problems, location)


def table_problems(db: Tables, table: str, rows: DataFrame) -> list[DataFrame]:
    """Every declared rule of ``table`` that batch rows break, alone or against the stored rows."""
    stored = db[table]
    problems: list[DataFrame] = []
    key = PRIMARY_KEYS.get(table)
    if key:
        problems += missing(rows, (key,)) + repeated(rows, (key,)) + clashing(rows, stored, (key,))
    for t, _rule, cols in UNIQUE_RULES:
        if t == table:
            problems += repeated(rows, cols) + clashing(rows, stored, cols)
    problems += [problem(rows.filter(r.bad), r.label) for r in row_rules(table)]
    for r in REFERENCES:
        if r.table == table:
            problems += unresolved(rows, r.column, db[r.parent], r.parent_column)
    return problems


def bulk_load(db: Tables, table: str, batch: DataFrame, as_of: str = DEFAULT_AS_OF,
              location: str | None = None) -> DataFrame:
    """Append a batch with any subset of a table's columns, all or nothing.

    Omitted columns get their defaults and an omitted serial id gets new
    consecutive ids (in the order of the other columns); the batch is then
    checked against every declared rule of the table (keys, uniqueness,
    required columns, ranges, labels, lengths, references into the stored
    parents), each rule only over rows the batch adds. Returns one row:
    table_name, batch_rows, accepted, rows_after.
    """
    problems = unconvertible(batch, table)
    rows = apply_defaults(table, batch, as_of)
    serial = SERIAL_IDS.get(table)
    if serial and serial not in batch.columns:
        rows = assign_ids(db[table], rows, serial, [c for c in columns(table) if c != serial])
    problems += table_problems(db, table, rows)
    stored_rows = db[table].count()
    batch_rows = batch.count()
    load = _finish(table, db[table], rows, problems, location)
    rows_after = stored_rows + (batch_rows if load.accepted else 0)
    return db.spark.createDataFrame([(table, batch_rows, load.accepted, rows_after)],
                                    "table_name string, batch_rows bigint, accepted boolean, rows_after bigint")


@job
def truncate_cascade(db: Tables, tables: Sequence[str] = ("reservation",), location: str | None = None) -> DataFrame:
    """Empty the named tables and, transitively, every table that references an emptied one.

    Emptied tables keep their schemas; their ids restart at 1 because new ids
    continue from the (now absent) maximum. Returns the row count of each of
    the twelve tables afterwards.
    """
    emptied = cascade_closure(list(tables))
    if location is not None:
        for t in TABLES:
            if t in emptied:
                empty_table(db.spark, location, t)
    counts = [db[t].select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for t in TABLES if t not in emptied]
    zeros = db.spark.createDataFrame([(t, 0) for t in TABLES if t in emptied], "table_name string, n_rows bigint")
    return reduce(DataFrame.unionByName, counts, zeros)


def _truncation_counts_sql(tables: Sequence[str]) -> str:
    emptied = cascade_closure(list(tables))
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS n_rows" if t in emptied
        else f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in TABLES)


# Row counts after emptying reservation and everything that references it, as DuckDB SQL.
TRUNCATE_RESERVATION_CASCADE_SQL = _truncation_counts_sql(("reservation",))
