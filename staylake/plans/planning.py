"""Looking ahead: free bedrooms, the cleaners' week, and how bookings for the coming months compare with last year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import DEFAULT_AS_OF, date_lit, month_start, parse_date, parse_ts, shift_months, ts_lit
from staylake.operators.nights import held_nights
from staylake.operators.numbering import numbered
from staylake.operators.reach import live, stay_rooms
from staylake.sources import Tables, job

DAY = dt.timedelta(days=1)


@job
def free_room_periods(db: Tables, from_date: str = "2027-01-01", to_date: str = "2027-03-31") -> DataFrame:
    """Availability calendar for online booking: every longest run of nights in the range in which a bedroom is free.

    A live stay holds its nights up to the one before check-out. Bedrooms without a branch are included. The held nights of
    a bedroom are few once repeats are gone, however many stays it has; the gaps between them are the free periods.
    """
    first, last = parse_date(from_date), parse_date(to_date)
    rooms = db.overnight_room.select("room_id", "hotel_id")
    held = held_nights(live(db.reservation).join(stay_rooms(db.overnight_room_reservation, rooms), "reservation_id"),
                       ["room_id", "hotel_id"], first, last).distinct()
    # The nights around the range count as held, so that every free period lies between two held nights.
    ends = rooms.select("room_id", "hotel_id", F.explode(F.array(date_lit(first - DAY), date_lit(last + DAY))).alias("night"))
    before = F.lag("night").over(Window.partitionBy("room_id").orderBy("night"))
    return (held.unionByName(ends).withColumn("before", before).withColumn("nights", F.datediff("night", "before") - 1)
            .filter("nights > 0")
            .select("room_id", "hotel_id", F.date_add("before", 1).alias("first_night"), F.date_sub("night", 1).alias("last_night"),
                    "nights"))


FREE_ROOM_PERIODS_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2027-01-01', DATE '2027-04-01', INTERVAL 1 DAY) t(d)),
free AS (
  SELECT o.room_id, o.hotel_id, n.night FROM overnight_room o CROSS JOIN nights n
  WHERE NOT EXISTS (
    SELECT 1 FROM overnight_room_reservation l JOIN reservation r USING (reservation_id)
    WHERE l.room_id = o.room_id AND r.status IN ('reserved', 'in process', 'terminated', 'completed')
      AND CAST(r.check_in_date AS DATE) <= n.night AND n.night < CAST(r.check_out_date AS DATE))),
islands AS (SELECT *, night - CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INTEGER) AS island FROM free)
SELECT room_id, hotel_id, min(night) AS first_night, max(night) AS last_night, CAST(count(*) AS INTEGER) AS nights
FROM islands GROUP BY room_id, hotel_id, island
"""


@job
def housekeeping_plan(db: Tables, from_date: str = "2026-11-16", to_date: str = "2026-11-22") -> DataFrame:
    """Which cleaner of the branch cleans which bedroom on which day; null where the branch has no cleaner yet.

    A bedroom is cleaned on the day after a night that a live stay held; on a `departure` the guests leave that day. The
    bedrooms are dealt round, departures first, so on each day any two cleaners of a branch differ by at most one bedroom
    and by at most one departure. Each day begins with another cleaner, so the odd room is not always the same person's.
    """
    first, last = parse_date(from_date), parse_date(to_date)
    rooms = db.overnight_room.filter("hotel_id is not null")
    stays = live(db.reservation).join(stay_rooms(db.overnight_room_reservation, rooms), "reservation_id")
    day = ["hotel_id", "work_date"]
    to_clean = (held_nights(stays, ["hotel_id", "room_id", "check_out_date"], first - DAY, last - DAY)
                .withColumn("work_date", F.date_add("night", 1)).groupBy(*day, "room_id")
                .agg(F.max(F.col("check_out_date").cast("date") == F.col("work_date")).alias("departure")))
    week = F.explode(F.sequence(F.greatest("contract_start", date_lit(first)), date_lit(last)))
    cleaners = (db.employee_details.filter((F.col("role") == "cleaner") & F.col("hotel_id").isNotNull())
                .filter(F.col("contract_start") <= date_lit(last))
                .select("hotel_id", F.col("user_id").alias("cleaner_id"), week.alias("work_date")))
    staff = cleaners.groupBy(*day).agg(F.count(F.lit(1)).alias("cleaners"))
    turn = F.pmod(F.col("number") + F.datediff("work_date", F.lit("2000-01-01").cast("date")), F.col("cleaners"))
    return (numbered(to_clean, day, "room_id", first="departure").join(staff, day, "left").withColumn("turn", turn)
            .join(numbered(cleaners, day, "cleaner_id").withColumnRenamed("number", "turn"), [*day, "turn"], "left")
            .select("work_date", "hotel_id", "room_id", "departure", "cleaner_id"))


@job
def booking_pace(db: Tables, as_of: str = DEFAULT_AS_OF, months: int = 4) -> DataFrame:
    """Nights booked so far for each of the coming months, per branch, against the same point a year earlier.

    `booked_last_year` are the nights of that month last year that were booked a year before `as_of`, `final_last_year` all
    of them, and `pace` is `booked` over `booked_last_year`. Canceled stays count too, as nothing tells when a stay was
    canceled. A stay is split by months, not by nights: the nights of one stay in one bedroom never repeat.
    """
    now = parse_ts(as_of)
    coming = [shift_months(month_start(now), k).date() for k in range(1, months + 1)]
    rooms = db.overnight_room.filter("hotel_id is not null")
    check_in, check_out = (F.col(c).cast("date") for c in ("check_in_date", "check_out_date"))
    year_before = shift_months(dt.datetime.combine(coming[0], dt.time()), -12)
    stays = (db.reservation.filter(F.col("created_at").isNotNull() & (F.col("check_out_date") >= ts_lit(year_before)))
             .filter(check_in < check_out).join(stay_rooms(db.overnight_room_reservation, rooms), "reservation_id"))
    touched = F.explode(F.sequence(F.trunc(F.greatest(check_in, date_lit(year_before)), "month"),
                                   F.trunc(F.greatest(F.date_sub(check_out, 1), date_lit(year_before)), "month"),
                                   F.expr("INTERVAL 1 MONTH"))).alias("held")
    spent = F.greatest(F.datediff(F.least("until", F.add_months("held", 1)), F.greatest("since", "held")), F.lit(0))
    slot = F.explode(F.array(F.struct(F.col("held").alias("month"), F.lit(False).alias("past")),
                             F.struct(F.add_months("held", 12).alias("month"), F.lit(True).alias("past"))))
    parts = (stays.select("hotel_id", "created_at", check_in.alias("since"), check_out.alias("until"), touched)
             .select("hotel_id", "created_at", spent.alias("nights"), slot.alias("slot")).select("hotel_id", "created_at", "nights", "slot.*")
             .filter(F.col("month").between(date_lit(coming[0]), date_lit(coming[-1]))))

    def total(condition):
        return F.sum(F.when(condition, F.col("nights")).otherwise(0))

    counted = parts.groupBy("hotel_id", "month").agg(
        total(~F.col("past") & (F.col("created_at") <= ts_lit(now))).alias("booked"),
        total(F.col("past") & (F.col("created_at") <= ts_lit(shift_months(now, -12)))).alias("booked_last_year"),
        total(F.col("past")).alias("final_last_year"))
    grid = rooms.select("hotel_id").distinct().withColumn("month", F.explode(F.array(*map(date_lit, coming))))
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("booked", "booked_last_year", "final_last_year")]
    return (grid.join(counted, ["hotel_id", "month"], "left").select("hotel_id", "month", *figures)
            .withColumn("pace", F.try_divide(F.col("booked").cast("double"), F.col("booked_last_year"))))


BOOKING_PACE_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2025-12-01', DATE '2027-04-01', INTERVAL 1 DAY) t(d)),
booked AS (
  SELECT DISTINCT r.reservation_id, o.room_id, o.hotel_id, r.created_at, n.night
  FROM reservation r JOIN overnight_room_reservation l USING (reservation_id) JOIN overnight_room o ON o.room_id = l.room_id
  JOIN nights n ON CAST(r.check_in_date AS DATE) <= n.night AND n.night < CAST(r.check_out_date AS DATE)
  WHERE r.created_at IS NOT NULL AND o.hotel_id IS NOT NULL),
months AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2026-12-01', DATE '2027-04-01', INTERVAL 1 MONTH) t(d)),
counted AS (
  SELECT h.hotel_id, m.month,
         count(*) FILTER (date_trunc('month', b.night) = m.month AND b.created_at <= TIMESTAMP '2026-11-15 12:00:00') AS booked,
         count(*) FILTER (date_trunc('month', b.night) = m.month - INTERVAL 1 YEAR
                          AND b.created_at <= TIMESTAMP '2025-11-15 12:00:00') AS booked_last_year,
         count(*) FILTER (date_trunc('month', b.night) = m.month - INTERVAL 1 YEAR) AS final_last_year
  FROM (SELECT DISTINCT hotel_id FROM overnight_room WHERE hotel_id IS NOT NULL) h CROSS JOIN months m
  LEFT JOIN booked b ON b.hotel_id = h.hotel_id
  GROUP BY ALL)
SELECT *, booked / nullif(booked_last_year, 0) AS pace FROM counted
"""
