"""Merged accounts against plain dictionaries, and a second merge that finds nothing to do."""

from collections import defaultdict

from pyspark.sql import functions as F

from staylake.plans.accounts import USER_COLUMNS, merge_guest_accounts, merged_tables
from staylake.sources import Tables
from tests.builders import db_of, hotel, stay, ts, user
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, norm, rows_of_spark


def rows_of(db, table):
    return [r.asDict() for r in db[table].collect()]


def expected(db):
    groups = defaultdict(list)
    for row in rows_of(db, "users"):
        groups[row["email"].strip().lower() or row["user_id"]].append(row)
    remaining, users = {}, []
    stays = defaultdict(int)
    for row in rows_of(db, "reservation"):
        stays[row["user_id"]] += 1
    for rows in groups.values():
        rows.sort(key=lambda r: r["user_id"])
        first = dict(rows[0])
        for column in ("phone_number", "created_at"):
            first[column] = next((r[column] for r in rows if r[column] is not None), None)
        users.append((*first.values(), len(rows) - 1, sum(stays[r["user_id"]] for r in rows)))
        remaining |= {r["user_id"]: first["user_id"] for r in rows}
    tables, spare = {}, {}
    for table, columns in USER_COLUMNS.items():
        seen, kept, aside = set(), [], []
        for row in sorted(rows_of(db, table), key=lambda r: r["user_id"] if table in ("user_authentication", "employee_details") else 0):
            new = {c: remaining.get(v, v) if c in columns else v for c, v in row.items()}
            if table in ("user_authentication", "employee_details"):
                if new["user_id"] in seen:
                    aside.append(tuple(row.values()))
                    continue
                seen.add(new["user_id"])
            kept.append(tuple(new.values()))
        tables[table], spare[table] = kept, aside
    return users, tables, spare


def same(found, rows):
    assert_same_rows(rows_of_spark(found), [tuple(norm(v) for v in row) for row in rows])


def check(spark, db, output):
    users, tables, spare = expected(db)
    same(merge_guest_accounts(db, output=output), users)
    after = merged_tables(db, output)
    for table, rows in tables.items():
        same(after[table], rows)
    for table in ("user_authentication", "employee_details"):
        same(spark.read.parquet(f"{output}/run-000001/set_aside/{table}.parquet"), spare[table])
    again = merge_guest_accounts(after, output=output)
    assert again.filter("merged_accounts > 0").isEmpty()
    twice = merged_tables(after, output)
    for table in ("users", *tables):
        assert_same_rows(rows_of_spark(twice[table]), rows_of_spark(after[table]))
    return spare


def test_stored_accounts(spark, scratch_dir):
    check(spark, Tables.read(spark, data_dir("sf0.01")), scratch_dir)


def test_logins_staff_and_managers_follow_their_account(spark, scratch_dir):
    users = [user(3, email=" Ann@Example.test\n", phone="03"), user(2, email="ann@example.test"), user(5, email="ANN@example.test", phone="05"),
             user(4, email="bo@example.test"), user(6, email=" "), user(7, email="  ")]
    users[1]["created_at"] = None
    login = {"password_hash": "made up", "password_last_updated": ts("2024-01-01 00:00:00")}
    staff = {"role": "cleaner", "contract_start": ts("2024-01-01 00:00:00").date()}
    db = db_of(spark, users=users, hotel=[{**hotel(1, "One"), "branch_manager_id": 5}, hotel(2, "Two")],
               user_authentication=[{"user_id": k, **login} for k in (3, 4, 5, 99)],
               employee_details=[{"user_id": 5, "supervisor_id": 3, **staff}, {"user_id": 4, "supervisor_id": 5, **staff}],
               reservation=[stay(k, u, "2024-01-01", "2024-01-02") for k, u in enumerate([2, 3, 5, 5, 4, None, 99])])
    spare = check(spark, db, scratch_dir)
    assert [row[0] for row in spare["user_authentication"]] == [5]
    after = merged_tables(db, scratch_dir)
    assert after.hotel.filter(F.col("branch_manager_id") == 2).count() == 1
    assert after.users.count() == 4
