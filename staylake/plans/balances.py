"""Month-end figures for the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import date_lit, parse_date, parse_ts, shift_months, ts_lit
from staylake.sources import Tables, job

FIGURES = ["canceled_held", "deposits", "guests_owe", "overpaid"]


@job
def month_end_balances(db: Tables, from_month: str = "2024-01", to_month: str = "2026-12") -> DataFrame:
    """Money held and money open at the end of each month.

    `canceled_held` was paid for canceled stays, `deposits` for stays that had not ended yet. For ended stays, `guests_owe`
    is what is still open and `overpaid` what was paid beyond the cost. Each payment counts once, refunds are negative, and
    ended stays without a cost are left out. Statuses are today's, as earlier ones are not stored.

    A stay's figures change only in months in which it is paid for or ends. Those changes are summed by month and then
    added up over the months, so the work grows with stays and payments and not with stays times months.
    """
    first, last = parse_date(f"{from_month}-01"), parse_date(f"{to_month}-01")
    months = F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 MONTH")))

    def month(column: str):
        return F.greatest(F.trunc(F.col(column).cast("date"), "month"), date_lit(first))

    paid = (db.payment.filter(F.col("reservation_id").isNotNull())
            .filter(F.col("created_at") < ts_lit(shift_months(parse_ts(last), 1)))
            .select("payment_id", "reservation_id", month("created_at").alias("month"), "amount").dropDuplicates(["payment_id"]))
    stays = db.reservation.filter("check_out_date is not null or status = 'canceled'").select(
        "reservation_id", F.coalesce(month("check_out_date"), date_lit(first)).alias("month"),
        F.struct(F.col("status").eqNullSafe("canceled").alias("canceled"), month("check_out_date").alias("ends"),
                 "total_cost").alias("stay"))
    whole = Window.partitionBy("reservation_id")
    in_order = whole.orderBy("month")
    # Payments of unknown stays find no stay among the rows of their reservation.
    states = (paid.unionByName(stays, allowMissingColumns=True)
              .groupBy("reservation_id", "month").agg(F.sum("amount").alias("paid"), F.max("stay").alias("stay"))
              .withColumn("received", F.coalesce(F.sum("paid").over(in_order), F.lit(0)))
              .withColumn("stay", F.max("stay").over(whole)).filter("stay is not null"))
    canceled, ended = F.col("stay.canceled"), F.col("month") >= F.col("stay.ends")
    open_cost = F.when(~canceled & ended, F.col("stay.total_cost") - F.col("received"))
    values = {"canceled_held": F.when(canceled, F.col("received")), "deposits": F.when(~canceled & ~ended, F.col("received")),
              "guests_owe": F.when(open_cost > 0, open_cost), "overpaid": F.when(open_cost < 0, -open_cost)}
    states = states.select("reservation_id", "month", *[F.coalesce(v, F.lit(0)).alias(c) for c, v in values.items()])
    changes = (states.select("month", *[(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in FIGURES])
               .groupBy("month").agg(*[F.sum(c).alias(c) for c in FIGURES]))
    running = Window.orderBy("month")
    return (db.spark.range(1).select(months.alias("month")).join(changes, "month", "left")
            .select("month", *[F.coalesce(F.sum(c).over(running), F.lit(0)).cast("decimal(20,2)").alias(c) for c in FIGURES]))


MONTH_END_BALANCES_SQL = """
WITH months AS (SELECT CAST(d AS DATE) AS month, d + INTERVAL 1 MONTH AS cutoff
                FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
payments AS (SELECT DISTINCT payment_id, reservation_id, amount, created_at FROM payment),
stays AS (
  SELECT m.month, m.cutoff, r.reservation_id, r.status, r.check_out_date, r.total_cost,
         coalesce(sum(p.amount) FILTER (p.created_at < m.cutoff), 0) AS received
  FROM months m CROSS JOIN reservation r LEFT JOIN payments p ON p.reservation_id = r.reservation_id
  GROUP BY ALL),
split AS (SELECT *, status IS NOT DISTINCT FROM 'canceled' AS canceled, total_cost - received AS open FROM stays)
SELECT month, coalesce(sum(received) FILTER (canceled), 0) AS canceled_held,
       coalesce(sum(received) FILTER (NOT canceled AND check_out_date >= cutoff), 0) AS deposits,
       coalesce(sum(open) FILTER (NOT canceled AND check_out_date < cutoff AND open > 0), 0) AS guests_owe,
       coalesce(-sum(open) FILTER (NOT canceled AND check_out_date < cutoff AND open < 0), 0) AS overpaid
FROM split GROUP BY month
"""
