"""Erased accounts against SQL, and what happens to logins, reviews, staff and stopped runs."""

import pytest

from staylake.plans import erasure
from staylake.sources import Tables
from staylake.sources.runs import start_run
from tests.builders import db_of, stay, ts, user
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accounts_match_sql_and_erasing_again_changes_nothing(spark, scale, scratch_dir):
    folder = data_dir(scale)
    db = Tables.read(spark, folder)
    assert_same_rows(rows_of_spark(erasure.erase_guest_data(db, output=scratch_dir)), rows_of_duck(duck(folder), erasure.ERASE_GUEST_DATA_SQL))
    once = erasure.erased_tables(db, scratch_dir)
    erasure.erase_guest_data(once, output=scratch_dir)
    for table in erasure.ERASED_TABLES:
        assert_same_rows(rows_of_spark(erasure.erased_tables(db, scratch_dir)[table]), rows_of_spark(once[table]))


def test_logins_and_review_texts_go_and_ratings_stay(spark, scratch_dir):
    users = [user(k, phone=f"0{k}") for k in (1, 2, 3, 4)]
    login = {"password_hash": "made up", "password_last_updated": ts("2024-01-01 00:00:00")}
    db = db_of(spark, users=users, user_authentication=[{"user_id": k, **login} for k in (1, 2, 3)],
               employee_details=[{"user_id": 8, "supervisor_id": 3, "role": "cleaner"}],
               reservation=[stay(1, 1, "2024-02-01", "2024-02-02"), stay(2, 2, "2024-12-30", "2025-01-01")],
               feedback=[{"feedback_id": k, "reservation_id": r, "rating": 5, "feedback_response": "Lovely (made up)"}
                         for k, r in enumerate([1, 2, None, 7])])
    erasure.erase_guest_data(db, output=scratch_dir)
    start_run(spark, scratch_dir)  # a later run that stopped
    after = erasure.erased_tables(db, scratch_dir)
    assert {r.user_id for r in after.users.collect() if r.first_name == "erased"} == {1, 4}
    assert {r.user_id for r in after.user_authentication.collect()} == {2, 3}
    assert {(r.feedback_id, r.rating, r.feedback_response is None) for r in after.feedback.collect()} == {
        (0, 5, True), (1, 5, False), (2, 5, False), (3, 5, False)}
