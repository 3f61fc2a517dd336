"""Broadcast joins behind a check of the broadcast side's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most entries to send to every task; beyond that the join shuffles.
SMALL = 2_000_000


def broadcast_if_small(stored: DataFrame, entries: Column | None = None) -> DataFrame:
    """Ask for a broadcast of a materialised table if it has few entries (rows, unless `entries` counts otherwise)."""
    count = stored.agg(F.count(F.lit(1)) if entries is None else entries).first()[0] or 0
    return F.broadcast(stored) if count <= SMALL else stored
