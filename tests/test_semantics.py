"""Hand-made cases for the semantics the reports must keep. All rows are made up for the tests."""

from decimal import Decimal

from staylake.plans import  quality
from tests.builders import db_of, hotel, user

AS_OF = "2026-11-15 12:00:00"


def test_unique_ignores_null_phones_but_flags_equal_emails(spark):
    db = db_of(spark, users=[user(1, email="a@x.test"), user(2, email="a@x.test"), user(3), user(4)])
    out = [(r.constraint_name, r.value, r.n_rows) for r in quality.check_unique(db).collect()]
    assert out == [("users.email", "a@x.test", 2)]
