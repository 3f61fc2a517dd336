"""Operational analytics over stays, rooms, payments, food and staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import date_in, month_of, nights, parse_date, shift_months
from staylake.functions.text import email_key, item_key
from staylake.operators.nights import held_nights
from staylake.operators.reach import live, stay_hotels
from staylake.operators.spend import paid_per_stay
from staylake.sources import Tables, job


@job
def staffing_summary(db: Tables) -> DataFrame:
    """Headcount, salary total and earliest contract per branch (null is its own group) and role as stored."""
    return (db.employee_details.groupBy("hotel_id", "role")
            .agg(F.count(F.lit(1)).alias("headcount"), F.sum("salary").alias("total_salary"),
                 F.min("contract_start").alias("min_contract_start")))


STAFFING_SUMMARY_SQL = """
SELECT hotel_id, role, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary,
       min(contract_start) AS min_contract_start
FROM employee_details GROUP BY hotel_id, role
"""


@job
def length_of_stay_distribution(db: Tables) -> DataFrame:
    """Stays per number of nights (negative and zero kept), with each value's share of all stays."""
    per_value = db.reservation.groupBy(nights().alias("nights")).agg(F.count(F.lit(1)).alias("stays"))
    # The total is summed from the aggregated rows (one per distinct nights value) as a scalar subquery.
    total = per_value.select(F.sum("stays")).scalar()
    return per_value.select("nights", "stays", (F.col("stays") / total).alias("share"))


LENGTH_OF_STAY_DISTRIBUTION_SQL = """
SELECT CAST(CAST(check_out_date AS DATE) - CAST(check_in_date AS DATE) AS INTEGER) AS nights,
       count(*) AS stays, count(*) / (SELECT count(*) FROM reservation) AS share
FROM reservation GROUP BY 1
"""


def _distinct_by(df: DataFrame, key: str) -> DataFrame:
    # Re-delivered copies share the key and are identical, so one row per key is exact.
    return df.dropDuplicates([key])


@job
def payment_method_mix(db: Tables) -> DataFrame:
    """Payments, amount and refunds per calendar month and method as stored, each payment once."""
    pay = _distinct_by(db.payment.filter(F.col("created_at").isNotNull()), "payment_id")
    return (pay.groupBy(month_of("created_at").alias("month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"),
                 F.count_if(F.col("amount") < 0).alias("refunds")))


PAYMENT_METHOD_MIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment WHERE created_at IS NOT NULL)
SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month, payment_method,
       count(DISTINCT payment_id) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       count(*) FILTER (WHERE amount < 0) AS refunds
FROM p GROUP BY 1, 2
"""


@job
def stays_spanning_branches(db: Tables) -> DataFrame:
    """Reservations whose bedrooms lie in two or more branches."""
    rows = (db.overnight_room_reservation.filter(F.col("room_id").isNotNull())
            .join(db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id"), "room_id"))
    return (rows.groupBy("reservation_id")
            .agg(F.countDistinct("hotel_id").alias("n_hotels"), F.countDistinct("room_id").alias("n_rooms"),
                 F.count(F.lit(1)).alias("n_links"))
            .filter(F.col("n_hotels") >= 2))


STAYS_SPANNING_BRANCHES_SQL = """
SELECT l.reservation_id, count(DISTINCT o.hotel_id) AS n_hotels, count(DISTINCT o.room_id) AS n_rooms,
       count(*) AS n_links
FROM overnight_room_reservation l JOIN overnight_room o ON o.room_id = l.room_id
WHERE o.hotel_id IS NOT NULL
GROUP BY l.reservation_id HAVING count(DISTINCT o.hotel_id) >= 2
"""


@job
def guest_contact_duplicates(db: Tables) -> DataFrame:
    """Accounts sharing an e-mail address once case and outer white space are ignored."""
    keyed = db.users.filter(F.col("email").isNotNull()).select(email_key(F.col("email")).alias("email_key"),
                                                               "user_id")
    return (keyed.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"),
                 F.min("user_id").alias("first_user_id"))
            .filter(F.col("n_users") >= 2))


@job
def guest_contact_duplicate_members(db: Tables) -> DataFrame:
    """The accounts of every shared normalised e-mail, one row each, with the group's size and first id.

    The same groups as ``guest_contact_duplicates`` without a per-group array,
    so a group holding a large share of accounts stays spread over many rows.
    """
    keyed = db.users.filter(F.col("email").isNotNull()).select(email_key(F.col("email")).alias("email_key"),
                                                               "user_id")
    groups = (keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("n_users"), F.min("user_id").alias("first_user_id"))
              .filter(F.col("n_users") >= 2))
    return keyed.join(groups, "email_key").select("email_key", "user_id", "n_users", "first_user_id")


GUEST_CONTACT_DUPLICATE_MEMBERS_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, user_id
           FROM users WHERE email IS NOT NULL),
g AS (SELECT email_key, count(*) AS n_users, min(user_id) AS first_user_id FROM k GROUP BY 1 HAVING count(*) >= 2)
SELECT k.email_key, k.user_id, g.n_users, g.first_user_id FROM k JOIN g ON g.email_key = k.email_key
"""


GUEST_CONTACT_DUPLICATES_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, user_id
           FROM users WHERE email IS NOT NULL)
SELECT email_key, count(*) AS n_users, list_sort(list(user_id)) AS user_ids, min(user_id) AS first_user_id
FROM k GROUP BY email_key HAVING count(*) >= 2
"""


@job
def hotel_rating_summary(db: Tables) -> DataFrame:
    """Feedback count, mean rating and 1-5 histogram per branch, each feedback once per branch it reaches."""
    hotels = stay_hotels(db.overnight_room_reservation, db.overnight_room)
    rated = (db.feedback.filter(F.col("rating").between(1, 5)).select("reservation_id", "rating")
             .join(hotels, "reservation_id"))
    hist = [F.count_if(F.col("rating") == i).alias(f"n_{i}") for i in range(1, 6)]
    per_hotel = rated.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n_feedback"),
                                               F.avg("rating").alias("avg_rating"), *hist)
    return (per_hotel.join(db.hotel.select("hotel_id", "name"), "hotel_id")
            .select("hotel_id", "name", "n_feedback", "avg_rating", *[f"n_{i}" for i in range(1, 6)]))


HOTEL_RATING_SUMMARY_SQL = """
WITH sh AS (SELECT DISTINCT l.reservation_id, o.hotel_id FROM overnight_room_reservation l
            JOIN overnight_room o ON o.room_id = l.room_id WHERE o.hotel_id IS NOT NULL),
rows AS (SELECT sh.hotel_id, f.rating FROM feedback f JOIN sh ON sh.reservation_id = f.reservation_id
         WHERE f.rating BETWEEN 1 AND 5)
SELECT h.hotel_id, h.name, count(*) AS n_feedback, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
       count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
       count(*) FILTER (WHERE rating = 5) AS n_5
FROM rows JOIN hotel h ON h.hotel_id = rows.hotel_id GROUP BY h.hotel_id, h.name
"""


@job
def repeat_guest_rate_by_hotel(db: Tables) -> DataFrame:
    """Share of each branch's guests with two or more non-canceled stays reaching it."""
    stays = (db.reservation.filter(F.col("user_id").isNotNull() & ~F.col("status").eqNullSafe("canceled"))
             .select("reservation_id", "user_id"))
    reach = stay_hotels(db.overnight_room_reservation, db.overnight_room).join(stays, "reservation_id")
    per_guest = reach.groupBy("hotel_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_guest.groupBy("hotel_id")
            .agg(F.count(F.lit(1)).alias("guests"), F.count_if(F.col("n") >= 2).alias("repeat_guests"))
            .withColumn("repeat_rate", F.col("repeat_guests") / F.col("guests")))


REPEAT_GUEST_RATE_BY_HOTEL_SQL = """
WITH sh AS (SELECT DISTINCT l.reservation_id, o.hotel_id FROM overnight_room_reservation l
            JOIN overnight_room o ON o.room_id = l.room_id WHERE o.hotel_id IS NOT NULL),
g AS (SELECT sh.hotel_id, r.user_id, count(DISTINCT r.reservation_id) AS n
      FROM sh JOIN reservation r ON r.reservation_id = sh.reservation_id
      WHERE r.user_id IS NOT NULL AND r.status IS DISTINCT FROM 'canceled'
      GROUP BY 1, 2)
SELECT hotel_id, count(*) AS guests, count(*) FILTER (WHERE n >= 2) AS repeat_guests,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM g GROUP BY hotel_id
"""


@job
def cancellation_rate_by_lead_time(db: Tables) -> DataFrame:
    """Cancellation share by booking lead time bucket: 0-6, 7-29, 30-89, 90+ days, or unknown."""
    lead = F.datediff(F.col("check_in_date").cast("date"), F.col("created_at").cast("date"))
    bucket = (F.when(lead.isNull() | (lead < 0), "unknown").when(lead < 7, "0-6").when(lead < 30, "7-29")
              .when(lead < 90, "30-89").otherwise("90+"))
    return (db.reservation.groupBy(bucket.alias("lead_bucket"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == "canceled").alias("canceled"))
            .withColumn("cancel_rate", F.col("canceled") / F.col("bookings")))


CANCELLATION_RATE_BY_LEAD_TIME_SQL = """
WITH b AS (
  SELECT status, CAST(check_in_date AS DATE) - CAST(created_at AS DATE) AS lead FROM reservation)
SELECT CASE WHEN lead IS NULL OR lead < 0 THEN 'unknown' WHEN lead < 7 THEN '0-6' WHEN lead < 30 THEN '7-29'
            WHEN lead < 90 THEN '30-89' ELSE '90+' END AS lead_bucket,
       count(*) AS bookings, count(*) FILTER (WHERE status = 'canceled') AS canceled,
       (count(*) FILTER (WHERE status = 'canceled')) / count(*) AS cancel_rate
FROM b GROUP BY 1
"""


@job
def guest_lifetime_value(db: Tables) -> DataFrame:
    """Per guest: stays, completed stays, nights, and de-duplicated room and food spend over all time."""
    zero = F.lit(0).cast("decimal(20,2)")
    pay = paid_per_stay(db.payment, "payment_id", "room_paid")
    food = paid_per_stay(db.food_order, "order_id", "food_paid")
    stays = (db.reservation.filter(F.col("user_id").isNotNull())
             .select("reservation_id", "user_id", "status", "check_in_date", "check_out_date")
             .join(pay, "reservation_id", "left").join(food, "reservation_id", "left"))
    per_user = stays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("status") == "completed").alias("completed_stays"),
        F.sum(F.greatest(nights(), F.lit(0))).cast("bigint").alias("nights"),
        F.coalesce(F.sum("room_paid"), zero).cast("decimal(20,2)").alias("room_paid"),
        F.coalesce(F.sum("food_paid"), zero).cast("decimal(20,2)").alias("food_paid"),
        F.min("check_in_date").alias("first_check_in"), F.max("check_in_date").alias("last_check_in"))
    return per_user.select("user_id", "stays", "completed_stays", "nights", "room_paid", "food_paid",
                           (F.col("room_paid") + F.col("food_paid")).cast("decimal(21,2)").alias("total"),
                           "first_check_in", "last_check_in")


GUEST_LIFETIME_VALUE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, reservation_id, amount FROM payment),
f AS (SELECT DISTINCT order_id, reservation_id, amount FROM food_order),
room AS (SELECT r.user_id, sum(p.amount) AS paid FROM reservation r JOIN p ON p.reservation_id = r.reservation_id
         GROUP BY 1),
food AS (SELECT r.user_id, sum(f.amount) AS paid FROM reservation r JOIN f ON f.reservation_id = r.reservation_id
         GROUP BY 1),
s AS (SELECT user_id, count(*) AS stays, count(*) FILTER (WHERE status = 'completed') AS completed_stays,
             sum(greatest(CAST(check_out_date AS DATE) - CAST(check_in_date AS DATE), 0)) AS nights,
             min(check_in_date) AS first_check_in, max(check_in_date) AS last_check_in
      FROM reservation WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT s.user_id, s.stays, s.completed_stays, CAST(s.nights AS BIGINT) AS nights,
       CAST(coalesce(room.paid, 0) AS DECIMAL(20,2)) AS room_paid,
       CAST(coalesce(food.paid, 0) AS DECIMAL(20,2)) AS food_paid,
       CAST(coalesce(room.paid, 0) + coalesce(food.paid, 0) AS DECIMAL(21,2)) AS total,
       s.first_check_in, s.last_check_in
FROM s LEFT JOIN room ON room.user_id = s.user_id LEFT JOIN food ON food.user_id = s.user_id
"""


@job
def payment_reconciliation(db: Tables) -> DataFrame:
    """Per reservation: agreed cost, distinct payments received and the open balance."""
    pay = paid_per_stay(db.payment, "payment_id", "paid")
    zero = F.lit(0).cast("decimal(20,2)")
    rows = db.reservation.select("reservation_id", "status", "total_cost").join(pay, "reservation_id", "left")
    paid = F.coalesce("paid", zero).cast("decimal(20,2)")
    return rows.select("reservation_id", "status", "total_cost",
                       F.coalesce("n_paid", F.lit(0)).cast("bigint").alias("n_payments"),
                       paid.alias("paid"), (F.col("total_cost") - paid).cast("decimal(21,2)").alias("balance"))


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT reservation_id, count(DISTINCT payment_id) AS n, sum(amount) AS paid
           FROM (SELECT DISTINCT payment_id, reservation_id, amount FROM payment) GROUP BY 1)
SELECT r.reservation_id, r.status, r.total_cost, CAST(coalesce(p.n, 0) AS BIGINT) AS n_payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       CAST(r.total_cost - coalesce(p.paid, 0) AS DECIMAL(21,2)) AS balance
FROM reservation r LEFT JOIN p ON p.reservation_id = r.reservation_id
"""


@job
def top_food_items_by_month(db: Tables, n: int = 5) -> DataFrame:
    """The n most ordered items of every month, names normalised and re-delivered orders counted once."""
    orders = _distinct_by(db.food_order.filter(F.col("created_at").isNotNull() & F.col("order_details").isNotNull()),
                          "order_id")
    counts = (orders.groupBy(month_of("created_at").alias("month"), item_key(F.col("order_details")).alias("item"))
              .agg(F.count(F.lit(1)).alias("times_ordered")))
    # Ranking runs over the aggregated (month, item) rows; Spark limits each partition before the shuffle.
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("times_ordered"), F.asc("item")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("month", F.col("rank").cast("int").alias("rank"), "item", "times_ordered"))


TOP_FOOD_ITEMS_BY_MONTH_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, created_at, order_details FROM food_order
           WHERE created_at IS NOT NULL AND order_details IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month,
             lower(regexp_replace(regexp_replace(order_details, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS item,
             count(*) AS times_ordered
      FROM o GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, item, times_ordered FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY times_ordered DESC, item) AS rank FROM c)
WHERE rank <= 5
"""


def _room_nights(db: Tables, rooms: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each (hotel_id, room_id, night) that a live stay holds, once. Stays meet their rooms before they become nights."""
    links = db.overnight_room_reservation.filter(F.col("room_id").isNotNull()).join(rooms, "room_id")
    return held_nights(live(db.reservation).join(links, "reservation_id"), ["hotel_id", "room_id"], first, last).distinct()


@job
def daily_occupancy(db: Tables, from_date: str = "2026-11-01", to_date: str = "2026-11-30") -> DataFrame:
    """Occupied bedrooms and occupancy share per branch and night, zeros included."""
    first, last = parse_date(from_date), parse_date(to_date)
    rooms = db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    occupied = (_room_nights(db, rooms, first, last)
                .groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("occupied_rooms")))
    totals = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("total_rooms"))
    grid = totals.select("hotel_id", "total_rooms",
                         F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night"))
    return (grid.join(occupied, ["hotel_id", "night"], "left")
            .select("hotel_id", "night", F.coalesce("occupied_rooms", F.lit(0)).cast("bigint").alias("occupied_rooms"),
                    F.col("total_rooms").cast("bigint").alias("total_rooms"))
            .withColumn("occupancy", F.col("occupied_rooms") / F.col("total_rooms")))


DAILY_OCCUPANCY_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2026-11-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d)),
rooms AS (SELECT room_id, hotel_id FROM overnight_room WHERE hotel_id IS NOT NULL),
totals AS (SELECT hotel_id, count(*) AS total_rooms FROM rooms GROUP BY 1),
occ AS (
  SELECT ro.hotel_id, n.night, count(DISTINCT ro.room_id) AS occupied_rooms
  FROM nights n
  JOIN reservation r ON CAST(r.check_in_date AS DATE) <= n.night AND n.night < CAST(r.check_out_date AS DATE)
  JOIN overnight_room_reservation l ON l.reservation_id = r.reservation_id
  JOIN rooms ro ON ro.room_id = l.room_id
  WHERE r.status IN ('reserved', 'in process', 'terminated', 'completed')
  GROUP BY 1, 2)
SELECT t.hotel_id, n.night, coalesce(o.occupied_rooms, 0) AS occupied_rooms, t.total_rooms,
       coalesce(o.occupied_rooms, 0) / t.total_rooms AS occupancy
FROM totals t CROSS JOIN nights n LEFT JOIN occ o ON o.hotel_id = t.hotel_id AND o.night = n.night
"""


def _month_bounds(from_month: str, to_month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(f"{from_month}-01")
    last_start = dt.datetime.fromisoformat(f"{to_month}-01")
    last = (shift_months(last_start, 1) - dt.timedelta(days=1)).date()
    return first, last


@job
def occupancy_rate_by_hotel_month(db: Tables, from_month: str = "2024-01", to_month: str = "2026-12") -> DataFrame:
    """Room-nights sold against room-nights available per branch and calendar month, zeros included."""
    first, last = _month_bounds(from_month, to_month)
    rooms = db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    sold = (_room_nights(db, rooms, first, last)
            .groupBy("hotel_id", F.trunc("night", "month").alias("month")).agg(F.count(F.lit(1)).alias("sold")))
    counts = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    grid = counts.select("hotel_id", "rooms",
                         F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    days = F.dayofmonth(F.last_day("month"))
    return (grid.join(sold, ["hotel_id", "month"], "left")
            .select("hotel_id", "month", F.col("rooms").cast("bigint").alias("rooms"),
                    (F.col("rooms") * days).cast("bigint").alias("available"),
                    F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"))
            .withColumn("rate", F.col("sold") / F.col("available")))


OCCUPANCY_RATE_BY_HOTEL_MONTH_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
months AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
rooms AS (SELECT room_id, hotel_id FROM overnight_room WHERE hotel_id IS NOT NULL),
counts AS (SELECT hotel_id, count(*) AS rooms FROM rooms GROUP BY 1),
sold AS (
  SELECT ro.hotel_id, CAST(date_trunc('month', n.night) AS DATE) AS month,
         count(DISTINCT (ro.room_id, n.night)) AS sold
  FROM nights n
  JOIN reservation r ON CAST(r.check_in_date AS DATE) <= n.night AND n.night < CAST(r.check_out_date AS DATE)
  JOIN overnight_room_reservation l ON l.reservation_id = r.reservation_id
  JOIN rooms ro ON ro.room_id = l.room_id
  WHERE r.status IN ('reserved', 'in process', 'terminated', 'completed')
  GROUP BY 1, 2)
SELECT c.hotel_id, m.month, c.rooms, c.rooms * day(last_day(m.month)) AS available,
       coalesce(s.sold, 0) AS sold, coalesce(s.sold, 0) / (c.rooms * day(last_day(m.month))) AS rate
FROM counts c CROSS JOIN months m LEFT JOIN sold s ON s.hotel_id = c.hotel_id AND s.month = m.month
"""


@job
def double_booked_rooms(db: Tables) -> DataFrame:
    """Pairs of live stays holding the same bedroom on overlapping nights.

    Each pair is found exactly once, on the first night both hold: the later
    starter (by check-in date, then id) meets every earlier stay still holding
    the room that night. Holding stays are expanded into nights, so the join is
    an equi-join on (room, night) that spreads a busy room over many tasks and
    only ever pairs stays that really overlap.
    """
    stays = live(db.reservation).select(
        "reservation_id", F.col("check_in_date").cast("date").alias("ci"),
        F.col("check_out_date").cast("date").alias("co"), "check_in_date", "check_out_date")
    links = (db.overnight_room_reservation.filter(F.col("room_id").isNotNull())
             .join(db.overnight_room.select("room_id", "hotel_id"), "room_id")
             .select("room_id", "hotel_id", "reservation_id").distinct())
    held = stays.filter(F.col("ci") < F.col("co")).join(links, "reservation_id")
    holders = held_nights(held, ["room_id", "reservation_id", "ci", "co"]).select(
        "room_id", "night", F.col("reservation_id").alias("res_a"), F.col("ci").alias("ci_a"),
        F.col("co").alias("co_a"))
    starters = held.select("room_id", "hotel_id", F.col("ci").alias("night"),
                           F.col("reservation_id").alias("res_b"), F.col("co").alias("co_b"))
    pairs = (starters.join(holders, ["room_id", "night"])
             .filter((F.col("ci_a") < F.col("night"))
                     | ((F.col("ci_a") == F.col("night")) & (F.col("res_a") < F.col("res_b")))))
    overlap = F.datediff(F.least("co_a", "co_b"), F.col("night"))
    return pairs.select("room_id", "hotel_id", F.least("res_a", "res_b").alias("reservation_a"),
                        F.greatest("res_a", "res_b").alias("reservation_b"), overlap.cast("int").alias("overlap_nights"))


DOUBLE_BOOKED_ROOMS_SQL = """
WITH s AS (
  SELECT DISTINCT l.room_id, o.hotel_id, r.reservation_id,
         CAST(r.check_in_date AS DATE) AS ci, CAST(r.check_out_date AS DATE) AS co
  FROM overnight_room_reservation l JOIN overnight_room o ON o.room_id = l.room_id
  JOIN reservation r ON r.reservation_id = l.reservation_id
  WHERE r.status IN ('reserved', 'in process', 'terminated', 'completed'))
SELECT a.room_id, a.hotel_id, a.reservation_id AS reservation_a, b.reservation_id AS reservation_b,
       CAST(least(a.co, b.co) - greatest(a.ci, b.ci) AS INTEGER) AS overlap_nights
FROM s a JOIN s b ON a.room_id = b.room_id AND a.reservation_id < b.reservation_id
WHERE least(a.co, b.co) > greatest(a.ci, b.ci)
"""


@job
def revenue_per_available_room(db: Tables, from_month: str = "2024-01", to_month: str = "2026-12") -> DataFrame:
    """RevPAR, ADR and occupancy per branch and month.

    A live stay's cost is spread evenly over its room-nights (nights times its
    distinct existing bedrooms); room revenue is the sum of those shares per
    branch and month. Sold room-nights count each (room, night) once; available
    room-nights are rooms times days in the month. ADR = revenue / sold,
    RevPAR = revenue / available.
    """
    first, last = _month_bounds(from_month, to_month)
    rooms = db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    stays = live(db.reservation).filter(nights() > 0).select(
        "reservation_id", "check_in_date", "check_out_date",
        F.coalesce("total_cost", F.lit(0)).alias("total_cost"), nights().alias("n_nights"))
    stay_room = (db.overnight_room_reservation.filter(F.col("room_id").isNotNull())
                 .join(db.overnight_room.select("room_id"), "room_id").select("reservation_id", "room_id").distinct())
    per_stay = stay_room.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("n_rooms"))
    share = (stays.join(per_stay, "reservation_id")
             .withColumn("share", F.col("total_cost") / (F.col("n_nights") * F.col("n_rooms")).cast("decimal(20,0)")))
    held = held_nights(share.join(stay_room, "reservation_id").join(rooms, "room_id"), ["hotel_id", "room_id", "share"],
                       first, last)
    sold = (held.groupBy("hotel_id", "room_id", "night").agg(F.sum("share").alias("share"))
            .groupBy("hotel_id", F.trunc("night", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sold"), F.sum("share").alias("room_revenue")))
    counts = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    grid = counts.select("hotel_id", "rooms",
                         F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    available = (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("bigint")
    out = (grid.join(sold, ["hotel_id", "month"], "left")
           .select("hotel_id", "month", available.alias("available"),
                   F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                   F.coalesce("room_revenue", F.lit(0)).cast("decimal(20,2)").alias("room_revenue")))
    return out.select("hotel_id", "month", "available", "sold", "room_revenue",
                      (F.col("sold") / F.col("available")).alias("occupancy"),
                      F.try_divide(F.col("room_revenue").cast("double"), F.col("sold")).alias("adr"),
                      (F.col("room_revenue").cast("double") / F.col("available")).alias("revpar"))


REVENUE_PER_AVAILABLE_ROOM_SQL = """
WITH nights AS (SELECT CAST(d AS DATE) AS night FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
months AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
rooms AS (SELECT room_id, hotel_id FROM overnight_room WHERE hotel_id IS NOT NULL),
counts AS (SELECT hotel_id, count(*) AS rooms FROM rooms GROUP BY 1),
stay_room AS (SELECT DISTINCT l.reservation_id, l.room_id FROM overnight_room_reservation l
              JOIN overnight_room o ON o.room_id = l.room_id),
per_stay AS (SELECT reservation_id, count(*) AS n_rooms FROM stay_room GROUP BY 1),
s AS (SELECT r.reservation_id, CAST(r.check_in_date AS DATE) AS ci, CAST(r.check_out_date AS DATE) AS co,
             coalesce(r.total_cost, 0) / ((CAST(r.check_out_date AS DATE) - CAST(r.check_in_date AS DATE)) * p.n_rooms)
               AS share
      FROM reservation r JOIN per_stay p ON p.reservation_id = r.reservation_id
      WHERE r.status IN ('reserved', 'in process', 'terminated', 'completed')
        AND CAST(r.check_out_date AS DATE) > CAST(r.check_in_date AS DATE)),
held AS (SELECT ro.hotel_id, sr.room_id, n.night, s.share
         FROM s JOIN nights n ON s.ci <= n.night AND n.night < s.co
         JOIN stay_room sr ON sr.reservation_id = s.reservation_id JOIN rooms ro ON ro.room_id = sr.room_id),
agg AS (SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS month, sum(share) AS room_revenue,
               count(DISTINCT (room_id, night)) AS sold FROM held GROUP BY 1, 2)
SELECT c.hotel_id, m.month, c.rooms * day(last_day(m.month)) AS available, coalesce(a.sold, 0) AS sold,
       CAST(coalesce(a.room_revenue, 0) AS DECIMAL(20,2)) AS room_revenue,
       coalesce(a.sold, 0) / (c.rooms * day(last_day(m.month))) AS occupancy,
       CAST(CAST(coalesce(a.room_revenue, 0) AS DECIMAL(20,2)) AS DOUBLE) / coalesce(a.sold, 0) AS adr,
       CAST(CAST(coalesce(a.room_revenue, 0) AS DECIMAL(20,2)) AS DOUBLE) / (c.rooms * day(last_day(m.month))) AS revpar
FROM counts c CROSS JOIN months m LEFT JOIN agg a ON a.hotel_id = c.hotel_id AND a.month = m.month
"""


@job
def meeting_room_utilisation(db: Tables) -> DataFrame:
    """Meeting-room bookings per branch and check-in month, with the share of the branch's rooms used.

    Canceled stays are left out; a repeated link counts as one booking of
    that room.
    """
    rooms = db.meeting_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    stays = db.reservation.filter(~F.col("status").eqNullSafe("canceled")).select(
        "reservation_id", month_of("check_in_date").alias("month"))
    booked = (db.meeting_room_reservation.filter(F.col("room_id").isNotNull()).distinct()
              .join(stays, "reservation_id").join(rooms, "room_id"))
    per_month = booked.groupBy("hotel_id", "month").agg(
        F.count(F.lit(1)).alias("bookings"), F.countDistinct("room_id").alias("rooms_used"))
    counts = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    return (per_month.join(counts, "hotel_id")
            .select("hotel_id", "month", "bookings", "rooms_used", "rooms",
                    (F.col("rooms_used") / F.col("rooms")).alias("utilisation")))


MEETING_ROOM_UTILISATION_SQL = """
WITH rooms AS (SELECT room_id, hotel_id FROM meeting_room WHERE hotel_id IS NOT NULL),
counts AS (SELECT hotel_id, count(*) AS rooms FROM rooms GROUP BY 1),
b AS (SELECT DISTINCT l.reservation_id, l.room_id FROM meeting_room_reservation l WHERE l.room_id IS NOT NULL),
x AS (SELECT ro.hotel_id, CAST(date_trunc('month', r.check_in_date) AS TIMESTAMP) AS month, b.room_id
      FROM b JOIN reservation r ON r.reservation_id = b.reservation_id JOIN rooms ro ON ro.room_id = b.room_id
      WHERE r.status IS DISTINCT FROM 'canceled')
SELECT x.hotel_id, x.month, count(*) AS bookings, count(DISTINCT x.room_id) AS rooms_used, c.rooms,
       count(DISTINCT x.room_id) / c.rooms AS utilisation
FROM x JOIN counts c ON c.hotel_id = x.hotel_id GROUP BY x.hotel_id, x.month, c.rooms
"""


@job
def room_type_demand(db: Tables) -> DataFrame:
    """Bookings, booked nights, revenue and canceled share per bedroom type and check-in month.

    A stay counts once per distinct bedroom type it holds (types as stored,
    null is a group); nights below zero count as zero. For setting prices by
    room type.
    """
    types = (db.overnight_room_reservation.filter(F.col("room_id").isNotNull())
             .join(db.overnight_room.select("room_id", "room_type"), "room_id")
             .select("reservation_id", "room_type").distinct())
    stays = db.reservation.select("reservation_id", month_of("check_in_date").alias("month"), "total_cost", "status",
                                  F.greatest(nights(), F.lit(0)).alias("n"))
    rows = types.join(stays, "reservation_id")
    return (rows.groupBy("month", "room_type")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("n").cast("bigint").alias("nights"),
                 F.sum("total_cost").alias("booked_value"),
                 F.count_if(F.col("status") == "canceled").alias("canceled"))
            .withColumn("cancel_rate", F.col("canceled") / F.col("bookings")))


ROOM_TYPE_DEMAND_SQL = """
WITH t AS (SELECT DISTINCT l.reservation_id, o.room_type FROM overnight_room_reservation l
           JOIN overnight_room o ON o.room_id = l.room_id)
SELECT CAST(date_trunc('month', r.check_in_date) AS TIMESTAMP) AS month, t.room_type, count(*) AS bookings,
       CAST(sum(greatest(CAST(r.check_out_date AS DATE) - CAST(r.check_in_date AS DATE), 0)) AS BIGINT) AS nights,
       CAST(sum(r.total_cost) AS DECIMAL(20,2)) AS booked_value,
       count(*) FILTER (WHERE r.status = 'canceled') AS canceled,
       (count(*) FILTER (WHERE r.status = 'canceled')) / count(*) AS cancel_rate
FROM t JOIN reservation r ON r.reservation_id = t.reservation_id GROUP BY 1, 2
"""


@job
def feedback_topics(db: Tables, n: int = 5) -> DataFrame:
    """Most mentioned complaint and praise sentences per branch, month and band.

    Reviews rated 1-2 are complaints and 4-5 praise. Each whole review text
    is split into sentences at ``.``, ``!`` and ``?``; a sentence is trimmed,
    its white space collapsed and lower-cased, and counts once per review
    however often the review repeats it. A review belongs to every branch its
    stay reaches and to the month it was written. Returns the ``n`` most
    mentioned sentences per (hotel_id, month, band), ties by sentence.
    """
    band = F.when(F.col("rating").between(1, 2), "complaint").when(F.col("rating").between(4, 5), "praise")
    reviews = (db.feedback.filter(F.col("feedback_response").isNotNull() & F.col("created_at").isNotNull())
               .select("feedback_id", "reservation_id", month_of("created_at").alias("month"), band.alias("band"),
                       "feedback_response")
               .filter(F.col("band").isNotNull()))
    sentences = (reviews.select("feedback_id", "reservation_id", "month", "band",
                                F.explode(F.split("feedback_response", "[.!?]+")).alias("s"))
                 .select("feedback_id", "reservation_id", "month", "band", item_key(F.col("s")).alias("phrase"))
                 .filter(F.col("phrase") != "")
                 .distinct())
    reach = stay_hotels(db.overnight_room_reservation, db.overnight_room)
    counts = (sentences.join(reach, "reservation_id")
              .groupBy("hotel_id", "month", "band", "phrase").agg(F.count(F.lit(1)).alias("mentions")))
    rank = F.row_number().over(Window.partitionBy("hotel_id", "month", "band")
                               .orderBy(F.desc("mentions"), F.asc("phrase")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("hotel_id", "month", "band", F.col("rank").cast("int").alias("rank"), "phrase", "mentions"))


FEEDBACK_TOPICS_SQL = r"""
WITH sh AS (SELECT DISTINCT l.reservation_id, o.hotel_id FROM overnight_room_reservation l
            JOIN overnight_room o ON o.room_id = l.room_id WHERE o.hotel_id IS NOT NULL),
r AS (SELECT feedback_id, reservation_id, CAST(date_trunc('month', created_at) AS TIMESTAMP) AS month,
             CASE WHEN rating BETWEEN 1 AND 2 THEN 'complaint' WHEN rating BETWEEN 4 AND 5 THEN 'praise' END AS band,
             feedback_response
      FROM feedback WHERE feedback_response IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT DISTINCT feedback_id, reservation_id, month, band,
             lower(regexp_replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS phrase
      FROM r, unnest(regexp_split_to_array(feedback_response, '[.!?]+')) AS u(x)
      WHERE band IS NOT NULL),
c AS (SELECT sh.hotel_id, s.month, s.band, s.phrase, count(*) AS mentions
      FROM s JOIN sh ON sh.reservation_id = s.reservation_id WHERE s.phrase <> '' GROUP BY 1, 2, 3, 4)
SELECT hotel_id, month, band, CAST(rank AS INTEGER) AS rank, phrase, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY hotel_id, month, band ORDER BY mentions DESC, phrase) AS rank FROM c)
WHERE rank <= 5
"""


@job
def branch_staff_load(db: Tables, from_month: str = "2024-01", to_month: str = "2027-03") -> DataFrame:
    """Stays per front-desk agent and room-nights per cleaner for each branch and month, zeros included.

    A stay counts in the month of its check-in and in each branch where it has a bedroom. Staff count from the month
    in which their contract starts. A ratio without staff is null.
    """
    first, last = _month_bounds(from_month, to_month)
    monthly = F.expr("INTERVAL 1 MONTH")
    rooms = db.overnight_room.filter(F.col("hotel_id").isNotNull()).select("room_id", "hotel_id")
    arriving = (live(db.reservation).filter(date_in("check_in_date", first, last))
                .filter(F.col("check_out_date") >= F.col("check_in_date"))
                .select("reservation_id", F.trunc("check_in_date", "month").alias("month")))
    stays = (arriving.join(stay_hotels(db.overnight_room_reservation, rooms), "reservation_id")
             .groupBy("hotel_id", "month").agg(F.count_distinct("reservation_id").alias("stays")))
    sold = (_room_nights(db, rooms, first, last)
            .groupBy("hotel_id", F.trunc("night", "month").alias("month")).agg(F.count(F.lit(1)).alias("room_nights")))
    hired = (db.employee_details.filter(F.col("role").isin("front_desk_agent", "cleaner") & (F.col("contract_start") <= F.lit(last)))
             .groupBy("hotel_id", F.greatest(F.trunc("contract_start", "month"), F.lit(first)).alias("since"))
             .agg(F.count_if(F.col("role") == "front_desk_agent").alias("agents"),
                  F.count_if(F.col("role") == "cleaner").alias("cleaners")))
    staff = (hired.select("hotel_id", "agents", "cleaners", F.explode(F.sequence("since", F.lit(last), monthly)).alias("month"))
             .groupBy("hotel_id", "month").agg(F.sum("agents").alias("front_desk_agents"), F.sum("cleaners").alias("cleaners")))
    grid = db.hotel.select("hotel_id", F.explode(F.sequence(F.lit(first), F.lit(last), monthly)).alias("month"))
    for part in (stays, sold, staff):
        grid = grid.join(part, ["hotel_id", "month"], "left")
    counts = ("stays", "room_nights", "front_desk_agents", "cleaners")
    return (grid.select("hotel_id", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
            .withColumn("stays_per_agent", F.try_divide("stays", "front_desk_agents"))
            .withColumn("room_nights_per_cleaner", F.try_divide("room_nights", "cleaners")))
