"""Sort keys that SQL databases and Spark disagree on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def enum_rank(col: str, labels: Sequence[str]) -> Column:
    """Position of a label in its declaration order; other labels after, then null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(col))
    return F.when(pos > 0, pos).when(F.col(col).isNotNull(), F.lit(len(labels) + 1)).otherwise(
        F.lit(len(labels) + 2))
