"""What was paid for each stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paid_per_stay(rows: DataFrame, key: str, alias: str) -> DataFrame:
    """Per reservation: distinct rows (`n_<alias>`) and their non-null amount total, re-delivered copies counted once.

    Copies share their stay, so one shuffle on the stay serves the de-duplication, the sum and the join that follows.
    """
    once = (rows.filter(F.col("reservation_id").isNotNull()).select("reservation_id", key, "amount")
            .repartition("reservation_id").dropDuplicates(["reservation_id", key]))
    return once.groupBy("reservation_id").agg(F.count(F.lit(1)).alias(f"n_{alias}"), F.sum("amount").alias(alias))
