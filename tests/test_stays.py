"""Status changes, contradictions, the wide stay table and staff load, on hand-made stays. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staylake.plans import analytics, stays
from staylake.sources.tables import read_table
from tests.builders import db_of, hotel, money, room, stay, ts

NOW = "2027-01-01 00:00:00"


def statuses(df):
    return {r.reservation_id: r.status for r in df.collect()}


def front_desk(spark):
    return db_of(spark, reservation=[
        stay(1, 1, "2026-12-31", "2027-01-03", status="reserved"),
        stay(2, 1, "2026-12-20", "2027-01-01", status="in process"),
        stay(3, 2, "2026-12-20", "2026-12-22", status="reserved"),
        stay(4, 2, "2027-02-01", "2027-02-03", status="reserved"),
        stay(5, 3, "2026-12-31", "2027-01-03", status="Reserved ")])


def test_due_moves_are_applied_and_written(spark, tmp_path):
    after = stays.change_stay_status(front_desk(spark), as_of=NOW, output=str(tmp_path / "after"))
    expected = {1: "in process", 2: "completed", 3: "canceled", 4: "reserved", 5: "Reserved "}
    assert statuses(after) == expected
    assert statuses(read_table(spark, str(tmp_path / "after"), "reservation")) == expected


def test_one_illegal_move_rejects_the_batch(spark, tmp_path):
    db = front_desk(spark)
    before = statuses(db.reservation)
    good = (1, "check in")
    for bad in ((2, "cancel"), (5, "check in"), (9, "cancel"), (None, "cancel"), (4, "upgrade"), (4, None), (1, "cancel")):
        moves = spark.createDataFrame([good, bad], "reservation_id bigint, move string")
        assert statuses(stays.change_stay_status(db, moves, output=str(tmp_path / "after"))) == before, bad
    assert not (tmp_path / "after").exists()


def test_contradictions(spark):
    crowded = stay(2, 1, "2026-01-01", "2026-01-03") | {"guest_count": 5}
    found = stays.stay_contradictions(db_of(
        spark, overnight_room=[room(1, 1), room(2, 1), room(3, 1) | {"capacity": None}],
        reservation=[stay(1, 1, "2026-01-05", "2026-01-03"), crowded, crowded | {"reservation_id": 3},
                     stay(4, 1, "2026-01-01", "2026-01-03", status=None), crowded | {"reservation_id": 5}],
        overnight_room_reservation=[{"reservation_id": 2, "room_id": 1}, {"reservation_id": 2, "room_id": 1},
                                    {"reservation_id": 2, "room_id": 2}, {"reservation_id": 3, "room_id": 3}],
        feedback=[{"feedback_id": 1, "reservation_id": 4, "rating": 3}, {"feedback_id": 2, "reservation_id": 2, "rating": 3},
                  {"feedback_id": 3, "reservation_id": 99, "rating": 3}],
        food_order=[{"order_id": n, "reservation_id": 2, "created_at": at} for n, at in (
            (1, ts("2025-12-31 23:59:59")), (2, ts("2026-01-03 23:00:00")), (3, ts("2026-01-04 00:00:00")),
            (3, ts("2026-01-04 00:00:00")), (4, None))]))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("dates", 1, 1), ("feedback", 1, 4), ("food_order", 1, 2), ("food_order", 3, 2), ("guests", 2, 2)]


def test_stay_facts_multiply_nothing(spark, tmp_path):
    payment = {"payment_id": 1, "reservation_id": 1, "amount": money(50)}
    facts = {r.reservation_id: r for r in stays.stay_facts(db_of(
        spark, overnight_room=[room(1, 7), room(2, 5)], meeting_room=[{"room_id": 1, "hotel_id": 7}],
        reservation=[stay(1, 1, "2026-01-01", "2026-01-04"), stay(2, 1, "2026-01-04", "2026-01-01")],
        overnight_room_reservation=[{"reservation_id": 1, "room_id": n} for n in (1, 1, 2, 9)],
        meeting_room_reservation=[{"reservation_id": 1, "room_id": 1}],
        payment=[payment, payment, payment | {"payment_id": 2, "amount": money(-20)}, payment | {"payment_id": 3, "amount": None}],
        food_order=[{"order_id": 1, "reservation_id": 1, "amount": None}],
        feedback=[{"feedback_id": n, "reservation_id": 1, "rating": n} for n in (4, 5, 6)]), str(tmp_path / "facts")).collect()}
    full, empty = facts[1], facts[2]
    assert (full.nights, full.bedrooms, full.meeting_rooms, full.hotel_ids) == (3, 2, 1, [5, 7])
    assert (full.room_paid, full.food_paid, full.food_orders) == (Decimal("30.00"), Decimal("0.00"), 1)
    assert (full.reviews, full.mean_rating) == (3, 4.5)
    assert (empty.nights, empty.bedrooms, empty.hotel_ids, empty.room_paid, empty.reviews, empty.mean_rating) == (
        0, 0, [], Decimal("0.00"), 0, None)


def test_branch_staff_load(spark):
    def member(user_id, role, start, branch=1):
        return {"user_id": user_id, "role": role, "contract_start": start and dt.date.fromisoformat(start), "hotel_id": branch}

    load = analytics.branch_staff_load(db_of(
        spark, hotel=[hotel(1, "One"), hotel(2, "Two")], overnight_room=[room(1, 1), room(2, 1)],
        employee_details=[member(1, "front_desk_agent", "2020-01-01"), member(2, "front_desk_agent", "2026-02-28"),
                          member(3, "cleaner", "2026-02-01"), member(4, "cleaner", None), member(5, "cleaner", "2020-01-01", None)],
        reservation=[stay(1, 1, "2026-01-30", "2026-02-02"), stay(2, 1, "2026-01-30", "2026-02-02", status="canceled")],
        overnight_room_reservation=[{"reservation_id": r, "room_id": n} for r, n in ((1, 1), (1, 1), (1, 2), (2, 1))]),
        from_month="2026-01", to_month="2026-02")
    assert sorted(tuple(r) for r in load.collect()) == [
        (1, dt.date(2026, 1, 1), 1, 4, 1, 0, 1.0, None), (1, dt.date(2026, 2, 1), 0, 2, 2, 1, 0.0, 2.0),
        (2, dt.date(2026, 1, 1), 0, 0, 0, 0, None, None), (2, dt.date(2026, 2, 1), 0, 0, 0, 0, None, None)]
