"""Calendar expressions and date arithmetic on Spark columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    """Parse an ISO date string (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(value: DateLike) -> dt.datetime:
    """The wall-clock instant 00:00 of a date, for comparisons on raw timestamps."""
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day)


def ts_lit(value: DateLike | dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal (midnight for a date)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    else:
        text = midnight(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def day_range(col: str | Column, start: DateLike, end: DateLike) -> Column:
    """``start <= date(col) < end`` written on the raw timestamp.

    Comparing the stored timestamp with two midnights lets Parquet statistics
    and partition pruning skip data; wrapping the column in ``to_date`` would
    not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def to_day(col: str | Column) -> Column:
    return F.to_date(col)


def week_start(col: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.to_date(col), "week")


def monday_on_or_before(value: DateLike) -> dt.date:
    d = as_date(value)
    return d - dt.timedelta(days=d.weekday())


def monday_after(value: DateLike) -> dt.date:
    """The Monday strictly after the date."""
    d = as_date(value)
    return d + dt.timedelta(days=7 - d.weekday())


def iso_week(col: str | Column) -> Column:
    return F.weekofyear(col)


def iso_year(col: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(col)).cast("int")


def season_from_zero(col: str | Column) -> Column:
    """0 for Dec-Feb, 1 Mar-May, 2 Jun-Aug, 3 Sep-Nov."""
    return F.floor((F.month(col) % 12) / 3).cast("int")


def season_from_one(col: str | Column) -> Column:
    """1 for Dec-Feb, 2 Mar-May, 3 Jun-Aug, 4 Sep-Nov."""
    return season_from_zero(col) + 1


def day_of_week(col: str | Column) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(col)


def is_leap_year(col: str | Column) -> Column:
    y = F.year(col)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def leap_day_of_year(col: str | Column) -> Column:
    """Day of year numbered as in a leap year: 1 March is always 61."""
    shift = F.when(~is_leap_year(col) & (F.month(col) >= 3), F.lit(1)).otherwise(F.lit(0))
    return (F.dayofyear(col) + shift).cast("int")


def week_of_month(col: str | Column) -> Column:
    """Monday-start week of the month: ceil((day + weekday of the 1st) / 7)."""
    first_weekday = F.weekday(F.trunc(F.to_date(col), "month"))
    return F.ceil((F.dayofmonth(col) + first_weekday) / 7).cast("int")


def add_months(value: DateLike, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the month's last day."""
    d = as_date(value)
    total = d.year * 12 + (d.month - 1) + months
    y, m = divmod(total, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))
