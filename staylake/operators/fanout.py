"""Sums over the side-by-side pairing of two child tables of a stay, without building the pairs.

Joining a stay to its payments and to its food orders at once pairs every
payment with every food order, so each payment counts once per food order and
the reverse. A pair is dropped only when both sides carry a time and both are
before a cutoff. Materialising the pairs is quadratic in the children of a
stay; instead each side is reduced per stay (partial aggregation, one shuffle
on the stay key) to counts and sums of all rows and of the "old" rows, and the
pair totals follow in closed form:

    pairs   = na * nb - oa * ob
    sum(a)  = Sa * nb - Sa_old * ob        (likewise for counts of non-null a)
    sum(b)  = Sb * na - Sb_old * oa

A missing side behaves as one row with null value and null time, i.e. never old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side(rows: DataFrame, key: str, value: str, ts: str, cutoff, prefix: str) -> DataFrame:
    old = F.col(ts).isNotNull() & (F.col(ts) < cutoff)
    return (rows.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                 F.count_if(old).alias(f"{prefix}_o"),
                 F.sum(value).alias(f"{prefix}_s"),
                 F.sum(F.when(old, F.col(value))).alias(f"{prefix}_so"),
                 F.count(value).alias(f"{prefix}_c"),
                 F.count(F.when(old, F.col(value))).alias(f"{prefix}_co")))


def paired_totals(stays: DataFrame, a: DataFrame, b: DataFrame, key: str, value: str, ts: str,
                  cutoff) -> DataFrame:
    """Per stay: surviving pair rows, and sum and non-null count of each side's value over them.

    ``stays`` holds ``key`` and any carried columns; ``a`` and ``b`` hold ``key``,
    ``value`` and ``ts``. Output adds ``pair_rows``, ``a_sum``, ``a_cnt``, ``b_sum``, ``b_cnt``.
    """
    sa = _side(a, key, value, ts, cutoff, "a")
    sb = _side(b, key, value, ts, cutoff, "b")
    joined = stays.join(sa, key, "left").join(sb, key, "left")
    zero = F.lit(0).cast("bigint")
    na = F.coalesce("a_n", F.lit(1)).cast("bigint")
    nb = F.coalesce("b_n", F.lit(1)).cast("bigint")
    oa = F.coalesce("a_o", zero)
    ob = F.coalesce("b_o", zero)
    dec0 = F.lit(0).cast("decimal(20,2)")
    a_sum = F.coalesce("a_s", dec0) * nb - F.coalesce("a_so", dec0) * ob
    b_sum = F.coalesce("b_s", dec0) * na - F.coalesce("b_so", dec0) * oa
    a_cnt = F.coalesce("a_c", zero) * nb - F.coalesce("a_co", zero) * ob
    b_cnt = F.coalesce("b_c", zero) * na - F.coalesce("b_co", zero) * oa
    carried = [c for c in stays.columns]
    return joined.select(*carried,
                         (na * nb - oa * ob).alias("pair_rows"),
                         a_sum.alias("a_sum"), a_cnt.alias("a_cnt"),
                         b_sum.alias("b_sum"), b_cnt.alias("b_cnt"))
