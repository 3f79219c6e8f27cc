"""Series cleaning: gap filling, grids, gap checks, trimming, interpolation.

Series are long DataFrames ``(keys..., date, value)``. Dense versions are
built without a join: one window per series (ordered by date) finds the next
present date, and each present row expands into itself plus the missing
periods that follow it. A series' rows are bounded by the calendar, not by
booking volume, so these windows stay small even for the hottest tour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, as_date, monday_on_or_before

Keys = list[str]


def _interval(step_days: int) -> Column:
    return F.expr(f"INTERVAL {int(step_days)} DAYS")


def date_spine(spark: SparkSession, start: DateLike, end: DateLike, step_days: int = 1,
               col: str = "date") -> DataFrame:
    """Dates from ``start`` through ``end`` inclusive.

    A weekly spine (``step_days=7``) starts at the Monday on or before
    ``start``. The spine's length is fixed by the parameters, not the data.
    """
    lo = as_date(start)
    if step_days == 7:
        lo = monday_on_or_before(lo)
    hi = as_date(end)
    if hi < lo:
        return spark.range(0).select(F.lit(lo).alias(col)).limit(0)
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi), _interval(step_days))).alias(col))


def fill_gaps(
    series: DataFrame,
    keys: Keys,
    date_col: str,
    value_col: str = "qty",
    step_days: int = 1,
    start: DateLike | None = None,
    end: DateLike | None = None,
    flag_col: str = "is_imputed",
    flag_null_values: bool = True,
) -> DataFrame:
    """Make every series dense on a daily (1) or weekly (7) grid.

    Each series runs from ``start`` (or its own first date) through ``end``
    (or its own last date), both inclusive; rows outside are dropped and a
    series with no row in the bounds disappears. Missing periods get value 0
    and ``flag_col`` true. A present row with a NULL value becomes 0 and is
    flagged when ``flag_null_values``; otherwise only inserted rows are
    flagged. Weekly dates are assumed to sit on Mondays.
    """
    if step_days not in (1, 7):
        raise ValueError("step_days must be 1 (daily) or 7 (weekly)")
    d = F.col(date_col)
    s = series
    lo = as_date(start) if start is not None else None
    hi = as_date(end) if end is not None else None
    if lo is not None:
        s = s.where(d >= F.lit(lo))
    if hi is not None:
        s = s.where(d <= F.lit(hi))
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(d).over(w)
    is_first = F.lag(d).over(w).isNull()
    after_last = F.lit(hi) if hi is not None else d
    seq_start = F.when(is_first, F.lit(lo)).otherwise(d) if lo is not None else d
    seq_end = F.coalesce(F.date_sub(nxt, step_days), after_last)
    s = s.select(
        *keys,
        d.alias("_present"),
        F.col(value_col).alias("_v"),
        F.sequence(seq_start, seq_end, _interval(step_days)).alias("_dates"),
    )
    out = s.select(*keys, "_present", "_v", F.explode("_dates").alias(date_col))
    here = F.col(date_col) == F.col("_present")
    flag = (~here | F.col("_v").isNull()) if flag_null_values else ~here
    return out.select(
        *keys,
        date_col,
        F.when(here, F.coalesce(F.col("_v"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(value_col),
        flag.alias(flag_col),
    )


def last_complete_period(end: DateLike, step_days: int) -> dt.date:
    """The last period start whose whole period ends by ``end``."""
    e = as_date(end)
    if step_days == 7:
        return monday_on_or_before(e - dt.timedelta(days=7))
    return e - dt.timedelta(days=1)


def fill_gaps_until(series: DataFrame, keys: Keys, date_col: str, end: DateLike, value_col: str = "qty",
                    step_days: int = 7) -> DataFrame:
    """Dense from each series' first period to the last one complete before ``end``."""
    return fill_gaps(series, keys, date_col, value_col, step_days, end=last_complete_period(end, step_days))


def fill_gaps_through(series: DataFrame, keys: Keys, date_col: str, end: DateLike, value_col: str = "qty",
                      step_days: int = 7) -> DataFrame:
    """Dense from each series' first period through ``end`` inclusive; only inserted rows are flagged."""
    return fill_gaps(series, keys, date_col, value_col, step_days, end=end, flag_null_values=False)


def fill_grid(series: DataFrame, keys: Keys, date_col: str, start: DateLike, end: DateLike,
              value_col: str = "qty", step_days: int = 7) -> DataFrame:
    """Every series with a row on the shared grid, over the whole grid, zero-filled and flagged."""
    lo = monday_on_or_before(start) if step_days == 7 else as_date(start)
    return fill_gaps(series, keys, date_col, value_col, step_days, start=lo, end=end)


def detect_gaps(series: DataFrame, keys: Keys, date_col: str, step_days: int = 7) -> DataFrame:
    """Per series, whether two consecutive rows are not exactly one step apart."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    off = F.datediff(F.col(date_col), F.lag(date_col).over(w)) != step_days
    return (
        series.select(*keys, F.coalesce(off, F.lit(False)).alias("_off"))
        .groupBy(*keys)
        .agg(F.bool_or("_off").alias("has_gaps"))
    )


def trim_leading_zeros(series: DataFrame, keys: Keys, date_col: str, value_col: str = "qty",
                       first_col: str = "first_nonzero") -> DataFrame:
    """Drop rows before each series' first non-zero value and record that date.

    All-zero series disappear.
    """
    w = Window.partitionBy(*keys)
    first = F.min(F.when(F.col(value_col) != 0, F.col(date_col))).over(w)
    return series.withColumn(first_col, first).where(F.col(date_col) >= F.col(first_col))


def interpolate_linear(series: DataFrame, keys: Keys, date_col: str, value_col: str = "qty",
                       flag_col: str = "is_interpolated") -> DataFrame:
    """Fill interior missing days on the straight line between known neighbours.

    Known days (non-NULL value) keep their value; days in between get
    ``p + (n - p) * (d - dp) / (dn - dp)``. Nothing is produced before the
    first or after the last known day.
    """
    known = series.where(F.col(value_col).isNotNull())
    w = Window.partitionBy(*keys).orderBy(date_col)
    nd = F.lead(date_col).over(w)
    nv = F.lead(value_col).over(w)
    seq_end = F.coalesce(F.date_sub(nd, 1), F.col(date_col))
    rows = known.select(
        *keys,
        F.col(date_col).alias("_d0"),
        F.col(value_col).cast("double").alias("_v0"),
        nd.alias("_d1"),
        nv.cast("double").alias("_v1"),
        F.sequence(F.col(date_col), seq_end).alias("_dates"),
    )
    out = rows.select(*keys, "_d0", "_v0", "_d1", "_v1", F.explode("_dates").alias(date_col))
    at_known = F.col(date_col) == F.col("_d0")
    frac = F.datediff(F.col(date_col), F.col("_d0")) / F.datediff(F.col("_d1"), F.col("_d0"))
    value = F.when(at_known, F.col("_v0")).otherwise(F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac)
    return out.select(*keys, date_col, value.alias(value_col), (~at_known).alias(flag_col))


def describe_series(series: DataFrame, keys: Keys, date_col: str, value_col: str = "qty") -> DataFrame:
    """Start, end, length through the panel's last date, and missing days per series.

    ``length`` counts days from the series' start through the latest date of
    any series (so series that end early show missing days).
    """
    per = series.groupBy(*keys).agg(
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # The panel end is a single value: a scalar subquery computes it once
    # (partial maxima per task) instead of a global window or a join.
    panel_end = series.agg(F.max(date_col)).scalar()
    length = (F.datediff(panel_end, F.col("start_date")) + 1).cast("int")
    return per.select(
        *keys, "start_date", "end_date", length.alias("length"), (length - F.col("_rows")).cast("long").alias("missing")
    )
