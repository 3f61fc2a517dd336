"""One account for every guest: merging user accounts that share an e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import email_key
from staylake.schema import PRIMARY_KEYS, REFERENCES, SCHEMAS
from staylake.sources import Tables, job
from staylake.sources.runs import finish_run, latest_run, start_run
from staylake.sources.storage import work_dir
from staylake.sources.tables import read_table, table_path

#: Columns that refer to a user account, by table.
USER_COLUMNS: dict[str, list[str]] = {}
for _reference in REFERENCES:
    if _reference.parent == "users":
        USER_COLUMNS.setdefault(_reference.table, []).append(_reference.column)


def shared_addresses(users: DataFrame) -> DataFrame:
    """Addresses that several accounts have: the account that remains, how many there are, and what it can take over."""
    def first_known(column: str):
        return F.min(F.when(F.col(column).isNotNull(), F.struct("user_id", column)))[column].alias(f"known_{column}")

    return (users.withColumn("address", email_key(F.col("email"))).filter("address <> ''").groupBy("address")
            .agg(F.min("user_id").alias("remaining"), F.count(F.lit(1)).alias("accounts"),
                 first_known("phone_number"), first_known("created_at"))
            .filter("accounts > 1"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Written and read again, so that the planner knows its size and broadcasts it if it is small."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def renamed(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Let a column name the remaining account wherever it names a merged one."""
    name = merged.select(F.col("user_id").alias(column), "remaining")
    return (table.join(name, column, "left").withColumn(column, F.coalesce("remaining", column)).select(*table.columns))


@job
def merge_guest_accounts(db: Tables, output: str | None = None) -> DataFrame:
    """Merge accounts with the same e-mail address (white space around it and case ignored) into the oldest one.

    The account with the smallest id remains, and takes over a phone number and registration time it lacks from the first
    account that has one. Returns the remaining accounts with the number of `merged_accounts` and the `reservations` of
    all of them.

    All tables that refer to accounts are written to a run folder in `output`: `users`, and the others with the remaining
    ids. Logins and staff records are one per account: the first account's is kept, spare ones go to
    `set_aside/<table>.parquet` with their old ids. `merged_tables` reads the result. Merging it again changes nothing.
    """
    spark = db.spark
    run = start_run(spark, output or work_dir(spark, "merge_guest_accounts"))
    shared = _stored(shared_addresses(db.users), f"{run}/merged/addresses")
    named = db.users.withColumn("address", email_key(F.col("email"))).join(shared, "address", "left")
    merged = _stored(named.filter("user_id <> remaining").select("user_id", "remaining"), f"{run}/merged/accounts")
    users = named.filter("remaining is null or user_id = remaining")
    kept = {c: F.coalesce(c, f"known_{c}").alias(c) for c in ("phone_number", "created_at")}
    users.select(*[kept.get(c, F.col(c)) for c in SCHEMAS["users"].fieldNames()]).write.parquet(table_path(run, "users"))
    for table, columns in USER_COLUMNS.items():
        rows = db[table]
        if PRIMARY_KEYS[table] in columns:
            # One row per account: of a group's rows, the one with the smallest id stays.
            group = rows.join(merged, "user_id", "left").withColumn("remaining", F.coalesce("remaining", "user_id"))
            spare = group.join(shared.select("remaining"), "remaining", "left_semi").groupBy("remaining").agg(
                F.min("user_id").alias("first")).join(group, "remaining").filter("user_id > first").select(*rows.columns)
            spare = _stored(spare, table_path(f"{run}/set_aside", table))
            rows = rows.join(spare.select("user_id"), "user_id", "left_anti")
        for column in columns:
            rows = renamed(rows, column, merged)
        rows.select(*SCHEMAS[table].fieldNames()).write.parquet(table_path(run, table))
    finish_run(spark, run)
    stays = read_table(spark, run, "reservation").groupBy("user_id").agg(F.count(F.lit(1)).alias("reservations"))
    groups = shared.select(F.col("remaining").alias("user_id"), (F.col("accounts") - 1).alias("merged_accounts"))
    return (read_table(spark, run, "users").join(groups, "user_id", "left").join(stays, "user_id", "left")
            .select(*SCHEMAS["users"].fieldNames(), F.coalesce("merged_accounts", F.lit(0)).alias("merged_accounts"),
                    F.coalesce("reservations", F.lit(0)).alias("reservations")))


def merged_tables(db: Tables, output: str) -> Tables:
    """The tables after the last finished merge into `output`; those that name no accounts are as in `db`."""
    run = latest_run(db.spark, output)
    return db.replace(**{t: read_table(db.spark, run, t) for t in ("users", *USER_COLUMNS)})
