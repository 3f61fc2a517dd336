"""Operator layer on hand-made rows (all made up for the tests)."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from staylake.operators.fanout import paired_totals
from staylake.operators.nights import held_nights
from staylake.operators.reach import stay_hotels, stay_rooms


def test_held_nights_clamp_to_window_and_skip_reversed_stays(spark):
    stays = spark.createDataFrame(
        [(1, dt.datetime(2026, 10, 30, 14), dt.datetime(2026, 11, 3, 11)),
         (2, dt.datetime(2026, 11, 29, 0), dt.datetime(2026, 12, 2, 0)),
         (3, dt.datetime(2026, 11, 10, 14), dt.datetime(2026, 11, 9, 11)),
         (4, dt.datetime(2026, 11, 5, 14), dt.datetime(2026, 11, 5, 18))],
        "reservation_id bigint, check_in_date timestamp_ntz, check_out_date timestamp_ntz")
    got = sorted((r.reservation_id, r.night) for r in
                 held_nights(stays, ["reservation_id"], dt.date(2026, 11, 1), dt.date(2026, 11, 30)).collect())
    assert got == [(1, dt.date(2026, 11, 1)), (1, dt.date(2026, 11, 2)),
                   (2, dt.date(2026, 11, 29)), (2, dt.date(2026, 11, 30))]


def test_reach_is_distinct_and_skips_missing_rooms_and_hotels(spark):
    links = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, None), (3, 99), (4, 12)],
                                  "reservation_id bigint, room_id bigint")
    rooms = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "room_id bigint, hotel_id bigint")
    assert sorted(tuple(r) for r in stay_hotels(links, rooms).collect()) == [(1, 1), (1, 2)]
    assert sorted(tuple(r) for r in stay_rooms(links, rooms).collect()) == [(1, 10, 1), (1, 11, 2), (4, 12, None)]


def _brute(a_rows, b_rows, cutoff):
    a = a_rows or [(None, None)]
    b = b_rows or [(None, None)]
    pairs = [(x, y) for x, y in itertools.product(a, b)
             if not (x[1] is not None and y[1] is not None and x[1] < cutoff and y[1] < cutoff)]
    a_vals = [x[0] for x, _ in pairs if x[0] is not None]
    b_vals = [y[0] for _, y in pairs if y[0] is not None]
    return len(pairs), sum(a_vals, Decimal(0)), len(a_vals), sum(b_vals, Decimal(0)), len(b_vals)


def test_paired_totals_match_the_materialised_pairs(spark):
    rng = random.Random(7)
    cutoff = dt.datetime(2026, 1, 1)
    times = [None, dt.datetime(2025, 6, 1), dt.datetime(2026, 6, 1)]
    values = [None, Decimal("10.00"), Decimal("-3.50"), Decimal("7.25")]
    a_rows, b_rows, expected = [], [], {}
    for stay in range(1, 41):
        a = [(rng.choice(values), rng.choice(times)) for _ in range(rng.randint(0, 3))]
        b = [(rng.choice(values), rng.choice(times)) for _ in range(rng.randint(0, 3))]
        a_rows += [(stay, v, t) for v, t in a]
        b_rows += [(stay, v, t) for v, t in b]
        expected[stay] = _brute(a, b, cutoff)
    schema = "reservation_id bigint, v decimal(10,2), t timestamp_ntz"
    stays = spark.createDataFrame([(s,) for s in expected], "reservation_id bigint")
    out = paired_totals(stays, spark.createDataFrame(a_rows, schema), spark.createDataFrame(b_rows, schema),
                        "reservation_id", "v", "t", F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    got = {r.reservation_id: (r.pair_rows, r.a_sum, r.a_cnt, r.b_sum, r.b_cnt) for r in out.collect()}
    assert got == expected
