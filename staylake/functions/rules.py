"""Row-level rules of the declared schema as column predicates.

Required values, ranges, labels and text lengths can be judged on one row
alone. The integrity checks, the clean load and the loaders all evaluate the
same list, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.text import rtrim_blanks
from staylake.schema import ENUMS, RANGES, REQUIRED, TEXT_LIMITS


@dataclass(frozen=True)
class RowRule:
    check: str
    constraint_name: str
    label: str
    bad: Column
    value: Column


def _outside(col: str, low, high) -> Column:
    bad = F.lit(False)
    if low is not None:
        bad = bad | (F.col(col) < low)
    if high is not None:
        bad = bad | (F.col(col) > high)
    return F.col(col).isNotNull() & bad


def row_rules(table: str) -> list[RowRule]:
    """Every row-level rule of ``table``: which rows break it and the value reported for them."""
    rules = [RowRule("not_null", "not_null", f"not_null:{c}", F.col(c).isNull(), F.lit(c))
             for c in REQUIRED.get(table, ())]
    rules += [RowRule("ranges", rule, rule, _outside(col, lo, hi), F.col(col).cast("string"))
              for t, rule, col, lo, hi in RANGES if t == table]
    rules += [RowRule("enums", f"enum:{col}", f"enum:{col}", F.col(col).isNotNull() & ~F.col(col).isin(*labels),
                      F.col(col)) for t, col, labels in ENUMS if t == table]
    rules += [RowRule("type_bounds", f"varchar({n}):{col}", f"varchar({n}):{col}",
                      F.length(rtrim_blanks(F.col(col))) > n, F.col(col)) for t, col, n in TEXT_LIMITS if t == table]
    return rules
