"""Erasing personal data of guests who have been away for long, while their bookings stay for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import parse_ts, shift_months, ts_lit
from staylake.schema import SCHEMAS
from staylake.sources import Tables, job
from staylake.sources.runs import finish_run, latest_run, start_run
from staylake.sources.storage import work_dir
from staylake.sources.tables import read_table, table_path

ERASED_TABLES = ("users", "user_authentication", "feedback")


def accounts_due(db: Tables, as_of: str, months: int) -> DataFrame:
    """Ids of accounts whose registration and last check-out both lie over `months` before `as_of`; staff is never due.

    An account with neither date is not due, as nothing tells its age.
    """
    left = db.reservation.filter("user_id is not null").groupBy("user_id").agg(F.max("check_out_date").alias("left"))
    staff = (db.employee_details.select(F.explode(F.array("user_id", "supervisor_id")).alias("user_id"))
             .unionByName(db.hotel.select(F.col("branch_manager_id").alias("user_id"))))
    cutoff = ts_lit(shift_months(parse_ts(as_of), -months))
    return (db.users.select("user_id", "created_at").join(left, "user_id", "left")
            .filter(F.greatest("created_at", "left") < cutoff).select("user_id").join(staff, "user_id", "left_anti"))


@job
def erase_guest_data(db: Tables, as_of: str = "2027-01-01 00:00:00", months: int = 24, output: str | None = None) -> DataFrame:
    """Erase names, contact data, logins and review texts of guests who are gone for `months`; returns all accounts afterwards.

    Accounts, stays, payments and ratings stay, so reports give the same figures. The three changed tables are written to one
    run folder in `output`, which counts only once all are complete: after a stop, readers still see the tables as before, and
    the next run erases everything that is due. `erased_tables` reads the result. Erasing it again changes nothing.
    """
    run = start_run(db.spark, output or work_dir(db.spark, "erase_guest_data"))
    accounts_due(db, as_of, months).write.parquet(f"{run}/due")
    due = db.spark.read.parquet(f"{run}/due")
    gone = F.col("due").isNotNull()
    blank = {"first_name": F.lit("erased"), "last_name": F.lit("erased"), "email": F.concat(F.lit("erased-"), "user_id"),
             "middle_name": F.lit(None), "phone_number": F.lit(None)}
    (db.users.join(due.withColumn("due", F.lit(True)), "user_id", "left")
     .select(*[F.when(gone, blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c) for c in SCHEMAS["users"].fieldNames()])
     .write.parquet(table_path(run, "users")))
    (db.user_authentication.join(due, "user_id", "left_anti").select(*SCHEMAS["user_authentication"].fieldNames())
     .write.parquet(table_path(run, "user_authentication")))
    stays = db.reservation.join(due, "user_id", "left_semi").select("reservation_id", F.lit(True).alias("due")).distinct()
    (db.feedback.join(stays, "reservation_id", "left").withColumn("feedback_response", F.when(~gone, F.col("feedback_response")))
     .select(*SCHEMAS["feedback"].fieldNames()).write.parquet(table_path(run, "feedback")))
    finish_run(db.spark, run)
    return read_table(db.spark, run, "users")


def erased_tables(db: Tables, output: str) -> Tables:
    """The tables after the last finished erasure into `output`; those without personal data are as in `db`."""
    run = latest_run(db.spark, output)
    return db.replace(**{t: read_table(db.spark, run, t) for t in ERASED_TABLES})


ERASE_GUEST_DATA_SQL = """
WITH dates AS (SELECT user_id, created_at AS seen FROM users UNION ALL SELECT user_id, check_out_date FROM reservation),
staff AS (SELECT user_id FROM employee_details UNION SELECT supervisor_id FROM employee_details
          UNION SELECT branch_manager_id FROM hotel),
due AS (SELECT user_id FROM dates GROUP BY user_id HAVING max(seen) < TIMESTAMP '2025-01-01'
        EXCEPT SELECT user_id FROM staff)
SELECT u.user_id, if(d.user_id IS NULL, first_name, 'erased') AS first_name, if(d.user_id IS NULL, middle_name, NULL) AS middle_name,
       if(d.user_id IS NULL, last_name, 'erased') AS last_name, if(d.user_id IS NULL, email, 'erased-' || u.user_id) AS email,
       if(d.user_id IS NULL, phone_number, NULL) AS phone_number, created_at
FROM users u LEFT JOIN due d ON d.user_id = u.user_id
"""
