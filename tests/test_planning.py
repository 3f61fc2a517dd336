"""Free periods, booking pace and month-end balances against SQL; the cleaners' week against its rules."""

from collections import Counter, defaultdict

import pytest

from staylake.operators.numbering import numbered
from staylake.plans import balances, planning
from staylake.sources import Tables
from tests.builders import db_of, link, pay, room, stay, ts
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (planning.free_room_periods, planning.FREE_ROOM_PERIODS_SQL),
    (planning.booking_pace, planning.BOOKING_PACE_SQL),
    (balances.month_end_balances, balances.MONTH_END_BALANCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, scale, report, sql):
    folder = data_dir(scale)
    assert_same_rows(rows_of_spark(report(Tables.read(spark, folder))), rows_of_duck(duck(folder), sql))


def check_week(db):
    """Every bedroom with a held night is cleaned once the day after, and the work of a branch is shared evenly."""
    rows = planning.housekeeping_plan(db).collect()
    rooms = {r.room_id: r.hotel_id for r in db.overnight_room.collect() if r.hotel_id is not None}
    linked = defaultdict(set)
    for r in db.overnight_room_reservation.collect():
        linked[r.reservation_id].add(r.room_id)
    expected = {}
    days = [ts(f"2026-11-{d}").date() for d in range(16, 23)]
    for r in db.reservation.collect():
        if r.status in ("reserved", "in process", "terminated", "completed") and r.check_in_date and r.check_out_date:
            for day in days:
                if r.check_in_date.date() < day <= r.check_out_date.date():
                    for one in linked[r.reservation_id] & rooms.keys():
                        expected[day, one] = expected.get((day, one), False) or r.check_out_date.date() == day
    assert len(rows) == len(expected) and {(r.work_date, r.room_id): r.departure for r in rows} == expected
    staff = defaultdict(set)
    for r in db.employee_details.collect():
        if r.role == "cleaner" and r.hotel_id is not None:
            for day in days:
                if r.contract_start and r.contract_start <= day:
                    staff[r.hotel_id, day].add(r.user_id)
    given, leaving = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        assert r.hotel_id == rooms[r.room_id]
        team = staff[r.hotel_id, r.work_date]
        assert r.cleaner_id in team if team else r.cleaner_id is None
        given[r.hotel_id, r.work_date][r.cleaner_id] += 1
        leaving[r.hotel_id, r.work_date][r.cleaner_id] += r.departure
    for key, team in [(key, team) for key, team in staff.items() if team]:
        for counts in (given[key], leaving[key]):
            shares = [counts[one] for one in team]
            assert max(shares) - min(shares) <= 1
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaners_share_the_work_evenly(spark, scale):
    check_week(Tables.read(spark, data_dir(scale)))


def test_a_large_branch_and_one_without_cleaners(spark):
    start = ts("2026-11-18").date()
    staff = [{"user_id": k, "hotel_id": 1, "role": "cleaner", "contract_start": start if k == 7 else ts("2020-01-01").date()}
             for k in range(1, 8)]
    db = db_of(spark, employee_details=staff, overnight_room=[room(k, 1 if k < 300 else 2) for k in range(310)],
               reservation=[stay(k, 1, "2026-11-14", f"2026-11-{16 + k % 5}") for k in range(310)],
               overnight_room_reservation=[link(k, k) for k in range(310)] * 2)
    rows = check_week(db)
    assert {r.cleaner_id for r in rows if r.hotel_id == 2} == {None}
    assert all(r.work_date >= start for r in rows if r.cleaner_id == 7)


def test_numbers_are_gapless_in_each_group(spark):
    rows = numbered(spark.range(1000).selectExpr("id", "id % 3 as g", "id % 7 = 0 as early"), ["g"], "id", first="early").collect()
    for g in range(3):
        group = sorted((r for r in rows if r.g == g), key=lambda r: r.number)
        assert [r.number for r in group] == list(range(len(group)))
        assert [r.early for r in group] == sorted((r.early for r in group), reverse=True)


def test_balances_follow_a_stay_from_deposit_to_refund(spark):
    db = db_of(spark, reservation=[stay(1, 1, "2024-02-27", "2024-03-01", cost=100), stay(2, 1, "2024-01-05", "2024-01-07", status="canceled")],
               payment=[pay(1, 1, 130, "2024-01-31 23:59:59"), pay(1, 1, 130, "2024-01-31 23:59:59"), pay(2, 1, -50, "2024-04-01"),
                        pay(3, 2, 40, "2023-12-31"), pay(4, 9, 70, "2024-01-01"), pay(5, 1, 9, None)])
    found = [tuple(map(float, r[1:])) for r in balances.month_end_balances(db, to_month="2024-04").orderBy("month").collect()]
    assert found == [(40, 130, 0, 0), (40, 130, 0, 0), (40, 0, 0, 30), (40, 0, 20, 0)]
