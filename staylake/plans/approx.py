"""Approximate aggregates for branch dashboards: distinct guests, stay-length quantiles and heavy items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import month_of, nights
from staylake.functions.text import item_key
from staylake.operators.reach import stay_hotels
from staylake.sources import Tables, job


@job
def approx_distinct_guests_by_hotel_month(db: Tables, sketch_bits: int = 14) -> DataFrame:
    """Distinct guests per branch and check-in month, estimated with HyperLogLog sketches.

    Sketches merge map-side, so a branch or guest holding many stays costs one
    sketch per task, not one row per stay. Small groups are counted
    exactly, and with 2**14 registers the standard error of large ones is below 1%.
    """
    stays = db.reservation.filter(F.col("user_id").isNotNull()).select(
        "reservation_id", "user_id", month_of("check_in_date").alias("month"))
    rooms = db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    # Repeated links or several rooms in one branch repeat a guest, which a distinct count ignores,
    # so the links are not de-duplicated first.
    reach = (db.overnight_room_reservation.filter(F.col("room_id").isNotNull()).join(rooms, "room_id")
             .join(stays, "reservation_id"))
    return (reach.groupBy("hotel_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double").alias("est_guests")))


@job
def approx_stay_length_quantiles(db: Tables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of nights per stay for each branch (canceled stays excluded).

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most n / accuracy, and every answer is an observed value.
    """
    stays = (db.reservation.filter(~F.col("status").eqNullSafe("canceled"))
             .select("reservation_id", nights().alias("nights")))
    per_hotel = stay_hotels(db.overnight_room_reservation, db.overnight_room).join(stays, "reservation_id")
    q = F.percentile_approx("nights", [0.5, 0.9, 0.99], accuracy)
    return (per_hotel.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n_stays"), q.alias("_q"))
            .select("hotel_id", "n_stays", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


@job
def approx_heavy_food_items(db: Tables, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of a month's orders, with their counts.

    Counting (month, item) pairs with map-side partial aggregation is exact and
    its shuffle is bounded by the number of distinct pairs per task, so no
    sketch error is needed; each order counts once however often it was
    delivered.
    """
    orders = (db.food_order.filter(F.col("created_at").isNotNull() & F.col("order_details").isNotNull())
              .dropDuplicates(["order_id"])
              .select(month_of("created_at").alias("month"), item_key(F.col("order_details")).alias("item")))
    counts = orders.groupBy("month", "item").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("month").agg(F.sum("c").alias("t"))
    return (counts.join(totals, "month").filter(F.col("c") >= F.lit(share) * F.col("t"))
            .select("month", "item", F.col("c").cast("double").alias("est_count")))
