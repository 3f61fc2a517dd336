"""Stays as the front desk and analysts see them: status changes, contradictions and one wide table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import nights, ts_lit
from staylake.operators.spend import paid_per_stay
from staylake.plans.ingest import broken_rules, problem, repeated
from staylake.schema import SCHEMAS
from staylake.sources import Tables, job
from staylake.sources.storage import freeze, work_dir
from staylake.sources.tables import read_table, table_path

#: What each move turns into what; a stay in any other status refuses it.
MOVES = {"check in": ("reserved", "in process"), "check out": ("in process", "completed"),
         "cancel": ("reserved", "canceled")}


def due_moves(reservations: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Moves (reservation_id, move) that are due: guests in their stay check in, ended stays check out or are canceled."""
    now, status = ts_lit(as_of), F.col("status")
    began, ended = F.col("check_in_date") <= now, F.col("check_out_date") <= now
    move = (F.when((status == "reserved") & ended, "cancel").when((status == "in process") & ended, "check out")
            .when((status == "reserved") & began & (F.col("check_out_date") > now), "check in"))
    return reservations.select("reservation_id", move.alias("move")).filter(F.col("move").isNotNull())


def refused_moves(reservations: DataFrame, moves: DataFrame) -> list[str]:
    """Why a batch of moves can't be applied: unknown moves, stays named twice, unknown stays, stays in another status."""
    starts = F.create_map(*[F.lit(x) for move, (start, _) in MOVES.items() for x in (move, start)])
    stored = reservations.select("reservation_id", "status", F.lit(True).alias("_found"))
    met = moves.join(stored, "reservation_id", "left")
    known = F.col("move").isin(*MOVES)
    return broken_rules([
        problem(moves.filter(~F.coalesce(known, F.lit(False))), "move"),
        *repeated(moves, ("reservation_id",)),
        problem(met.filter(F.col("_found").isNull()), "reference:reservation_id"),
        problem(met.filter(F.col("_found") & known & ~F.col("status").eqNullSafe(starts[F.col("move")])), "status")])


@job
def change_stay_status(db: Tables, moves: DataFrame | None = None, as_of: str = "2027-01-01 00:00:00",
                       output: str | None = None) -> DataFrame:
    """Check guests in, check them out and cancel stays: all moves of a batch, or none if one is refused.

    `moves` holds (reservation_id, move) with the moves `check in`, `check out` and `cancel`; by default it is what is
    due at `as_of`. The changed table is written to `output`, a new folder, and returned. After a refused batch nothing
    is written and the table comes back as it was.
    """
    moves = freeze((due_moves(db.reservation, as_of) if moves is None else moves).select("reservation_id", "move"))
    if refused_moves(db.reservation, moves):
        return db.reservation
    ends = F.create_map(*[F.lit(x) for move, (_, end) in MOVES.items() for x in (move, end)])
    changed = (db.reservation.join(moves, "reservation_id", "left")
               .withColumn("status", F.coalesce(ends[F.col("move")], F.col("status")))
               .select(*SCHEMAS["reservation"].fieldNames()))
    location = output or work_dir(db.spark, "stay-status")
    changed.write.parquet(table_path(location, "reservation"))
    return read_table(db.spark, location, "reservation")


@job
def stay_contradictions(db: Tables) -> DataFrame:
    """Records that contradict their stay, one row per rule and record.

    `dates`: the stay ends before it begins. `guests`: more guests than its bedrooms hold; not judged without known
    bedrooms, guest count or capacities. `feedback`: a review of a stay that isn't completed. `food_order`: an order on
    a day outside the stay. Records without a known stay are left to the reference checks.
    """
    stays = db.reservation.filter(F.col("reservation_id").isNotNull())
    beds = (db.overnight_room_reservation.join(db.overnight_room.select("room_id", "capacity"), "room_id")
            .select("reservation_id", "room_id", "capacity").distinct()
            .groupBy("reservation_id").agg(F.sum("capacity").alias("beds"),
                                           F.count_if(F.col("capacity").isNull()).alias("unknown")))
    crowded = (stays.join(beds.filter("unknown = 0"), "reservation_id").filter(F.col("guest_count") > F.col("beds")))
    early = (db.feedback.select("feedback_id", "reservation_id").join(stays.select("reservation_id", "status"), "reservation_id")
             .filter(~F.col("status").eqNullSafe("completed")))
    ordered = F.col("ordered_at").cast("date")
    misplaced = (db.food_order.select("order_id", "reservation_id", F.col("created_at").alias("ordered_at"))
                 .join(stays.select("reservation_id", "check_in_date", "check_out_date"), "reservation_id")
                 .filter((ordered < F.col("check_in_date").cast("date")) | (ordered > F.col("check_out_date").cast("date"))))
    found = [(stays.filter(F.col("check_out_date") < F.col("check_in_date")), "dates", "reservation_id"),
             (crowded, "guests", "reservation_id"), (early, "feedback", "feedback_id"), (misplaced, "food_order", "order_id")]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(rule).alias("rule"), F.col(record).alias("record_id"), "reservation_id")
        for rows, rule, record in found]).distinct()


@job
def stay_facts(db: Tables, output: str | None = None) -> DataFrame:
    """Every stay once, with its rooms, branches, payments, food orders and ratings, written for analysts to read.

    Each of these is summed up per stay before it is joined, so nothing is multiplied. The table is written to `output`,
    a new folder.
    """
    def rooms_of(links: DataFrame, rooms: DataFrame, kind: str) -> DataFrame:
        return (links.filter(F.col("reservation_id").isNotNull()).join(rooms.select("room_id", "hotel_id"), "room_id")
                .select("reservation_id", "hotel_id", F.lit(kind).alias("kind"), "room_id"))

    rooms = (rooms_of(db.overnight_room_reservation, db.overnight_room, "bedroom")
             .unionByName(rooms_of(db.meeting_room_reservation, db.meeting_room, "meeting room")))
    reached = rooms.groupBy("reservation_id").agg(
        F.size(F.collect_set(F.when(F.col("kind") == "bedroom", F.col("room_id")))).alias("bedrooms"),
        F.size(F.collect_set(F.when(F.col("kind") == "meeting room", F.col("room_id")))).alias("meeting_rooms"),
        F.array_sort(F.collect_set("hotel_id")).alias("hotel_ids"))
    reviews = db.feedback.filter(F.col("reservation_id").isNotNull()).groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("mean_rating"))
    facts = (db.reservation.join(reached, "reservation_id", "left")
             .join(paid_per_stay(db.payment, "payment_id", "room_paid"), "reservation_id", "left")
             .join(paid_per_stay(db.food_order, "order_id", "food_paid"), "reservation_id", "left")
             .join(reviews, "reservation_id", "left"))

    def or_zero(column: str, kind: str):
        return F.coalesce(F.col(column), F.lit(0)).cast(kind)

    location = output or work_dir(db.spark, "stay-facts")
    facts.select(
        "reservation_id", "user_id", "status", "check_in_date", "check_out_date", "total_cost",
        F.greatest(nights(), F.lit(0)).alias("nights"), or_zero("bedrooms", "bigint").alias("bedrooms"),
        or_zero("meeting_rooms", "bigint").alias("meeting_rooms"),
        F.coalesce("hotel_ids", F.array().cast("array<bigint>")).alias("hotel_ids"),
        or_zero("room_paid", "decimal(20,2)").alias("room_paid"), or_zero("food_paid", "decimal(20,2)").alias("food_paid"),
        or_zero("n_food_paid", "bigint").alias("food_orders"), or_zero("reviews", "bigint").alias("reviews"),
        "mean_rating").write.parquet(location)
    return db.spark.read.parquet(location)
