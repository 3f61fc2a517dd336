"""Text normalisation used to compare contact data and menu items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (blanks, tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def email_key(col: Column) -> Column:
    """Comparable e-mail address: outer white space removed, Unicode lower case."""
    return F.lower(strip_space(col))


def item_key(col: Column) -> Column:
    """Comparable menu item: trimmed, inner white-space runs collapsed to one blank, lower case."""
    return F.lower(F.regexp_replace(strip_space(col), _INNER_SPACE, " "))


def rtrim_blanks(col: Column) -> Column:
    """Remove trailing U+0020 blanks only; other trailing white space is kept."""
    return F.rtrim(col)
