"""New bedrooms for coming stays that are double-booked.

Bookings that cannot move keep their rooms; what is left of each room's calendar is a set of free periods. The clashing
ones then settle in rounds. In a round, each takes its own room if that is free, else one of the free rooms of its branch
and type. If several want a room for the same night, one of them gets it and the others try again. Periods only shrink, so
a booking for which nothing is free stays without a room.

The room with the longest free period decides whether anything is free, and the n-th booking of a night tries the n-th
free room. No task has to see more than one room's calendar or one night of one branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import date_lit, parse_ts, ts_lit
from staylake.operators.nights import held_nights
from staylake.operators.reach import live
from staylake.sources import Tables, job
from staylake.sources.storage import freeze

#: Free periods without an end last until here.
FAR = "9999-12-31"
BOOKING = ["reservation_id", "room_id"]
KIND = ["hotel_id", "room_type"]


def _bookings(db: Tables, as_of: dt.datetime) -> DataFrame:
    """Bedrooms held by live stays tonight or later, once each, with their nights [first, until)."""
    stays = live(db.reservation).filter(F.col("check_out_date") >= ts_lit(as_of.date())).select(
        "reservation_id", "check_in_date", "check_out_date",
        F.greatest(F.col("check_in_date").cast("date"), date_lit(as_of.date())).alias("first"),
        F.col("check_out_date").cast("date").alias("until"),
        ((F.col("status") == "reserved") & (F.col("check_in_date") > ts_lit(as_of))).alias("coming"))
    return (stays.filter((F.col("first") < F.col("until")) & (F.col("check_in_date").cast("date") < F.col("until")))
            .join(db.overnight_room_reservation.dropna(subset=["room_id"]).distinct(), "reservation_id")
            .join(db.overnight_room.select("room_id", *KIND), "room_id"))


def _cut(periods: DataFrame, taken: DataFrame) -> DataFrame:
    """What stays free of `periods` (room_id, free_from, free_until and others) after `taken` (room_id, first, until)."""
    within = (F.col("room_id") == F.col("held_id")) & (F.col("first") < F.col("free_until")) & (F.col("until") > F.col("free_from"))
    met = periods.join(taken.withColumnRenamed("room_id", "held_id"), within, "left")
    order = Window.partitionBy("room_id", "free_from").orderBy("first")
    before = F.coalesce(F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.col("free_from"))
    after = F.greatest(F.max("until").over(order.rowsBetween(Window.unboundedPreceding, 0)), "free_from")
    last = F.lead(F.lit(1)).over(order).isNull()

    def piece(start: Column, end: Column) -> Column:
        return F.struct(start.alias("free_from"), end.alias("free_until"))

    kept = [c for c in periods.columns if not c.startswith("free_")]
    pieces = F.array(piece(before, F.col("first")), F.when(last, piece(F.coalesce(after, F.col("free_from")), F.col("free_until"))))
    return met.select(*kept, pieces.alias("pieces")).select(*kept, F.inline("pieces")).filter("free_from < free_until")


def _choices(blocked: DataFrame, free: DataFrame, turn: int) -> DataFrame:
    """Add to each booking a `choice`: a room of its branch and type that is free all its nights, null if there is none."""
    night = [*KIND, "first"]
    asked = blocked.select(*night).dropna().distinct()
    latest = blocked.agg(F.max("first")).first()[0]
    days = F.sequence("free_from", F.least(F.date_sub("free_until", 1), date_lit(latest or FAR)))
    open_rooms = (free.filter(F.col("free_from") <= date_lit(latest or FAR))
                  .select(*KIND, F.col("room_id").alias("choice"), F.col("free_until").alias("until"), F.explode(days).alias("first"))
                  .join(asked, night, "left_semi"))
    # Longest periods first: the rooms that a booking may take are then the first ones of its night.
    order = Window.partitionBy(*night).orderBy(F.col("until").desc(), F.col("choice").isNull(), "choice", *BOOKING)
    ranked = (blocked.withColumn("choice", F.lit(None).cast("long")).unionByName(open_rooms, allowMissingColumns=True)
              .withColumn("rooms", F.count("choice").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("ahead", F.row_number().over(order) - F.col("rooms")))
    rooms = ranked.filter("choice is not null").select(*night, "choice", F.col("rooms").alias("nth"))
    nth = F.when(F.col("rooms") > 0, F.pmod(F.col("ahead") + turn * 7919, F.col("rooms")) + 1)
    return ranked.filter("choice is null").drop("choice").withColumn("nth", nth).join(rooms, [*night, "nth"], "left").select(
        *blocked.columns, "choice")


def _settle(waiting: DataFrame, free: DataFrame, turn: int) -> DataFrame:
    """One round: add to each waiting booking `new_room_id` and whether it is `settled`."""
    own = free.select("room_id", "free_from", "free_until")
    fits = (F.col("first") >= F.col("free_from")) & (F.col("until") <= F.col("free_until"))
    at_home = freeze(waiting.join(own, "room_id", "left").groupBy(*waiting.columns)
                     .agg(F.coalesce(F.max(fits), F.lit(False)).alias("home")))
    blocked = _choices(at_home.filter("not home").drop("home"), free, turn)
    wishes = freeze(at_home.filter("home").drop("home").withColumn("choice", F.col("room_id")).unionByName(blocked))
    # Who stays at home goes first; else chance decides, so that few rounds are needed.
    rank = F.struct((F.col("choice") != F.col("room_id")).alias("moves"), F.xxhash64(*BOOKING).alias("draw"), *BOOKING)
    nights = (wishes.dropna(subset=["choice"])
              .select(*BOOKING, "choice", rank.alias("rank"), F.explode(F.sequence("first", F.date_sub("until", 1))).alias("night")))
    won = nights.groupBy("choice", "night").agg(F.min("rank").alias("best"))
    lost = nights.join(won, ["choice", "night"]).filter(F.col("rank") != F.col("best")).select(*BOOKING).distinct()
    return (wishes.join(lost.withColumn("lost", F.lit(True)), BOOKING, "left")
            .select(*waiting.columns, F.col("choice").alias("new_room_id"), F.col("lost").isNull().alias("settled")))


@job
def rebooking_plan(db: Tables, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """A bedroom for every coming reserved booking that shares its room with another live stay on some night.

    One row per such booking and room: new_room_id is the same room, another one of the same branch and type, or null if
    all of those are taken on one of its nights. No two bookings with a room meet in the finished plan, and a booking moves
    only if its room is held by another. All other bookings keep their rooms. Rooms without a branch or type have no
    substitutes.
    """
    now = parse_ts(as_of)
    bookings = freeze(_bookings(db, now))
    nights = held_nights(bookings, [*BOOKING, "coming"], first=now.date())
    shared = nights.groupBy("room_id", "night").agg(F.count(F.lit(1)).alias("n"), F.max("coming").alias("any")).filter("n > 1 and any")
    clashing = nights.filter("coming").join(shared.select("room_id", "night"), ["room_id", "night"]).select(*BOOKING).distinct()
    marked = freeze(bookings.join(clashing.withColumn("clashes", F.lit(True)), BOOKING, "left"))
    waiting = marked.filter("clashes").select(*BOOKING, *KIND, "first", "until")
    calendar = db.overnight_room.select("room_id", *KIND, date_lit(now.date()).alias("free_from"), date_lit(FAR).alias("free_until"))
    free = freeze(_cut(calendar, marked.filter("clashes is null").select("room_id", "first", "until")))
    plan, turn = [], 0
    while not waiting.isEmpty():
        round_ = freeze(_settle(waiting, free, turn))
        settled = round_.filter("settled")
        plan.append(settled.select(*BOOKING, "new_room_id"))
        taken = settled.dropna(subset=["new_room_id"]).select(F.col("new_room_id").alias("room_id"), "first", "until")
        free = freeze(_cut(free, taken))
        waiting = round_.filter("not settled").select(*waiting.columns)
        turn += 1
    result = waiting.select(*BOOKING, F.lit(None).cast("long").alias("new_room_id"))
    for part in plan:
        result = result.unionByName(part)
    return result
