"""The rules of a rebooking plan, checked night by night on small random hotels."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from staylake.operators.reach import LIVE_STATUSES
from staylake.plans.rebooking import rebooking_plan
from tests.builders import db_of, link, room, stay

AS_OF = dt.datetime(2027, 1, 1)


def random_hotels(seed: int, bookings: int, rooms: int, days: int) -> dict:
    pick = random.Random(seed)
    stays, links = [], []
    for k in range(bookings):
        first = AS_OF + dt.timedelta(days=pick.randrange(-5, days), hours=pick.choice([0, 0, 15]))
        last = first + dt.timedelta(days=pick.choice([-1, 0, 1, 2, 3, 9]))
        stays.append(stay(k, 1, first.isoformat(), last.isoformat(),
                          status=pick.choice(["reserved"] * 8 + ["in process", "canceled", "completed", "Reserved ", None])))
        links += [link(k, pick.choice([*range(1, rooms // 2), *range(rooms + 1), 1, None])) for _ in range(pick.choice([0, 1, 1, 1, 2]))]
    kinds = [(1, "double"), (1, "double"), (1, "single"), (2, "double"), (None, "double"), (1, None)]
    return {"reservation": stays, "overnight_room_reservation": links + links[:3],
            "overnight_room": [room(k, kinds[k % 6][0], room_type=kinds[k % 6][1]) for k in range(1, rooms)]}


def assert_plan_holds(rows: dict, plan: list) -> None:
    kinds = {r["room_id"]: (r["hotel_id"], r["room_type"]) for r in rows["overnight_room"]}
    stays = {r["reservation_id"]: r for r in rows["reservation"] if r["status"] in LIVE_STATUSES}
    bookings = {(r["reservation_id"], r["room_id"]) for r in rows["overnight_room_reservation"]
                if r["reservation_id"] in stays and r["room_id"] in kinds}

    def nights(booking):
        one = stays[booking[0]]
        return range(one["check_in_date"].toordinal(), one["check_out_date"].toordinal())

    def holders(room_of):
        held = defaultdict(set)
        for booking in bookings:
            for night in nights(booking):
                held[room_of(booking), night].add(booking)
        return held

    before = holders(lambda booking: booking[1])
    expected = {b for b in bookings if stays[b[0]]["status"] == "reserved" and stays[b[0]]["check_in_date"] > AS_OF
                and any(len(before[b[1], night]) > 1 for night in nights(b))}
    new = {(r.reservation_id, r.room_id): r.new_room_id for r in plan}
    assert set(new) == expected and len(plan) == len(new)
    after = holders(lambda booking: new.get(booking, booking[1]))

    def taken(room_id, booking):
        return any(after[room_id, night] - {booking} for night in nights(booking))

    for booking, room_id in new.items():
        same_kind = [r for r, kind in kinds.items() if None not in kind and kind == kinds[booking[1]]]
        if room_id is None:
            assert all(taken(r, booking) for r in {*same_kind, booking[1]})
        else:
            assert not taken(room_id, booking) and room_id in {*same_kind, booking[1]}
            assert room_id == booking[1] or taken(booking[1], booking)


@pytest.mark.parametrize("seed, bookings, rooms, days", [(1, 60, 14, 20), (2, 150, 9, 12), (3, 250, 40, 25), (4, 120, 3, 60)])
def test_plan_rules_hold_on_random_hotels(spark, seed, bookings, rooms, days):
    rows = random_hotels(seed, bookings, rooms, days)
    assert_plan_holds(rows, rebooking_plan(db_of(spark, **rows)).collect())


def test_first_come_stays_and_the_other_moves(spark):
    stays = [stay(1, 1, "2026-12-30 15:00:00", "2027-01-05 10:00:00", status="in process"),
             stay(2, 1, "2027-01-03 15:00:00", "2027-01-06 10:00:00", status="reserved"),
             stay(3, 1, "2027-01-05 15:00:00", "2027-01-07 10:00:00", status="reserved")]
    rooms = [room(1, 1), room(2, 1), room(3, 2), room(4, 1, room_type="single")]
    plan = rebooking_plan(db_of(spark, reservation=stays, overnight_room=rooms,
                                overnight_room_reservation=[link(1, 1), link(2, 1), link(3, 1)]))
    assert sorted(map(tuple, plan.collect())) == [(2, 1, 2), (3, 1, 1)]


def test_no_bookings_give_an_empty_plan(spark):
    assert rebooking_plan(db_of(spark)).collect() == []
