"""Rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round halves away from zero (on the decimal form of the value)."""
    return F.round(col, places)


def round_half_even(col: Column, places: int) -> Column:
    """Round halves to the even neighbour, as NumPy does."""
    return F.bround(col, places)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half up; NULL on a zero denominator."""
    return round_half_up(ratio(num * F.lit(100), den), places)
