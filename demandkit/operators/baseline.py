"""Year-over-year growth factors and the growth-scaled weekly baseline.

For week ``t`` of a dense weekly series, ``ly(s)`` is the value 52 rows
before ``s`` and

    ratio(t) = sum w(s) * qty(s) / sum w(s) * ly(s)

over weeks ``s`` in ``[t - 364 days, t]`` whose ``ly`` is known, with the
recency weight ``w(s) = round(1 / max(1, ceil(days(t - s) / 30)), 2)``.
The weight is constant on 30-day bands, so each weighted sum is a handful
of bounded range-frame sums (one per band) instead of a self-join over the
year; no per-row arrays are built.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, as_date

DEFAULT_CAP = 2.5
CAPS = (1.5, 2.0, 2.5, 3.0)
LOOKBACK_DAYS = 364
SEASON_ROWS = 52


def recency_bands(lookback_days: int = LOOKBACK_DAYS, band_days: int = 30):
    """``(first_day, last_day, weight_in_hundredths)`` for each recency band.

    Band k (k = 1, 2, ...) covers days ``(30(k-1), 30k]``, the first band
    also day 0; its weight is ``1/k`` rounded half up to two places.
    """
    bands = []
    k = 1
    while True:
        lo = 0 if k == 1 else band_days * (k - 1) + 1
        if lo > lookback_days:
            break
        hi = min(band_days * k, lookback_days)
        weight = int((Decimal(100) / Decimal(k)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        bands.append((lo, hi, weight))
        k += 1
    return bands


def _weighted_sum(value: Column, keys: list[str], day_col: str, bands) -> Column:
    total = None
    for lo, hi, weight in bands:
        frame = Window.partitionBy(*keys).orderBy(day_col).rangeBetween(-hi, -lo)
        term = F.coalesce(F.sum(value).over(frame), F.lit(0)) * F.lit(weight)
        total = term if total is None else total + term
    return total


def _capped(ratio: Column, ly_now: Column, den: Column, cap: float) -> Column:
    return (
        F.when(ly_now.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.lit(float(cap)))
        .otherwise(F.least(ratio, F.lit(float(cap))))
    )


def yoy_ratios(dense: DataFrame, keys: list[str], date_col: str, measures: list[str],
               season_rows: int = SEASON_ROWS) -> DataFrame:
    """Adds ``<m>_lag52`` and raw ratios ``_num_<m>``/``_den_<m>`` for each measure.

    Qualifying weeks are those where the first measure's lag is known.
    """
    order = Window.partitionBy(*keys).orderBy(date_col)
    day_col = "_day"
    first = measures[0]
    df = dense.withColumn(day_col, F.unix_date(F.col(date_col)))
    for m in measures:
        df = df.withColumn(f"{m}_lag52", F.lag(m, season_rows).over(order))
    known = F.col(f"{first}_lag52").isNotNull()
    bands = recency_bands()
    for m in measures:
        num = _weighted_sum(F.when(known, F.col(m)), keys, day_col, bands)
        den = _weighted_sum(F.when(known, F.col(f"{m}_lag52")), keys, day_col, bands)
        df = df.withColumn(f"_num_{m}", num).withColumn(f"_den_{m}", den)
    return df


def yoy_scaling_factor(dense: DataFrame, keys: list[str] = ["item_id"], date_col: str = "week_start",
                       value_col: str = "qty", caps=CAPS, default_cap: float = DEFAULT_CAP,
                       factor_lags=(4, 8, 12)) -> DataFrame:
    """Recency-weighted year-over-year ratio, capped variants, factor and its lags.

    The input must be dense (one row per week, see ``fill_gaps``): the lag is
    positional. While ``ly(t)`` is unknown every output is NULL; when the
    weighted ``ly`` sum is 0 the ratio is NULL and each capped value is its
    cap.
    """
    df = yoy_ratios(dense, keys, date_col, [value_col])
    ly = F.col(f"{value_col}_lag52")
    num, den = F.col(f"_num_{value_col}"), F.col(f"_den_{value_col}")
    ratio = F.when(ly.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)
    df = df.withColumn("ratio", ratio)
    names = []
    for cap in caps:
        name = "ratio_cap_" + str(cap).rstrip("0").rstrip(".").replace(".", "_")
        df = df.withColumn(name, _capped(F.col("ratio"), ly, den, cap))
        names.append(name)
    df = df.withColumn("factor", _capped(F.col("ratio"), ly, den, default_cap))
    order = Window.partitionBy(*keys).orderBy(date_col)
    lag_names = []
    for k in factor_lags:
        df = df.withColumn(f"factor_lag{k}", F.lag("factor", k).over(order))
        lag_names.append(f"factor_lag{k}")
    return df.select(
        *keys, date_col, value_col, F.col(f"{value_col}_lag52").alias(f"{value_col}_lag52"),
        "ratio", *names, "factor", *lag_names,
    )


def yoy_scaling_factor_multi(dense: DataFrame, keys: list[str] = ["item_id"], date_col: str = "week_start",
                             measures=("qty", "demand"), cap: float = DEFAULT_CAP) -> DataFrame:
    """The year-over-year ratio and capped factor for several measures at once.

    Weeks qualify by the first measure's lag alone.
    """
    measures = list(measures)
    df = yoy_ratios(dense, keys, date_col, measures)
    ly_first = F.col(f"{measures[0]}_lag52")
    cols = []
    for m in measures:
        num, den = F.col(f"_num_{m}"), F.col(f"_den_{m}")
        ratio = F.when(ly_first.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)
        cols += [ratio.alias(f"ratio_{m}"), _capped(ratio, ly_first, den, cap).alias(f"factor_{m}")]
    return df.select(*keys, date_col, *cols)


def growth_scaled_forecast(factors: DataFrame, keys: list[str] = ["item_id"], date_col: str = "week_start",
                           value_col: str = "qty", horizons=(4, 8, 12)) -> DataFrame:
    """Last year's value times the factor known ``h`` weeks earlier, for each horizon."""
    ly = F.col(f"{value_col}_lag52")
    return factors.select(
        *keys, date_col, value_col,
        *[(ly * F.col(f"factor_lag{h}")).alias(f"forecast_h{h}") for h in horizons],
    )


def next_weeks_forecast(factors: DataFrame, last_week: DateLike, weeks: int = 13, keys: list[str] = ["item_id"],
                        date_col: str = "week_start", value_col: str = "qty") -> DataFrame:
    """Last year's value times the latest factor for each of the ``weeks`` after a series' last known week.

    The series are dense, so the value 52 weeks before a coming week is a
    fixed number of rows before the last one. Weeks without such a value or
    factor keep their row, with a NULL forecast.
    """
    order = Window.partitionBy(*keys).orderBy(date_col)
    ahead = F.array(*[
        F.struct(F.lit(k).alias("weeks_ahead"), F.lag(value_col, SEASON_ROWS - k).over(order).alias("qty_last_year"))
        for k in range(1, weeks + 1)])
    last = factors.select(*keys, date_col, "factor", ahead.alias("_ahead")).where(F.col(date_col) == F.lit(as_date(last_week)))
    rows = last.select(*keys, date_col, "factor", F.explode("_ahead").alias("_a"))
    return rows.select(
        *keys, F.date_add(date_col, F.col("_a.weeks_ahead") * 7).alias(date_col), "_a.weeks_ahead", "_a.qty_last_year", "factor",
        (F.col("_a.qty_last_year") * F.col("factor")).alias("forecast"))


def around_last_week(weekly: DataFrame, last_week: DateLike, weeks: int = 13, recent_weeks: int = 4, key: str = "item_id",
                     date_col: str = "week_start", value_col: str = "qty") -> DataFrame:
    """One row per series: its first week, its last ``recent_weeks`` weeks, the same weeks a year before (``then_qty``)
    and each of the ``weeks`` that followed those (``next_qty``). Missing weeks count as 0."""
    last = as_date(last_week)
    year_ago = last - dt.timedelta(weeks=SEASON_ROWS)
    week, value = F.col(date_col), F.coalesce(F.col(value_col), F.lit(0))

    def total(after: dt.date, until: dt.date) -> Column:
        return F.sum(F.when((week > F.lit(after)) & (week <= F.lit(until)), value).otherwise(0))

    recent = dt.timedelta(weeks=recent_weeks)
    ends = [year_ago + dt.timedelta(weeks=k) for k in range(weeks + 1)]
    return weekly.groupBy(key).agg(
        F.min(date_col).alias("first_week"), total(last - recent, last).alias("recent_qty"),
        total(year_ago - recent, year_ago).alias("then_qty"),
        F.array(*[total(a, b) for a, b in zip(ends, ends[1:])]).alias("next_qty"))


def young_series_forecast(summary: DataFrame, groups: DataFrame, last_week: DateLike, key: str = "item_id",
                          group_col: str = "category_1", date_col: str = "week_start") -> DataFrame:
    """Coming weeks of series without a value a year earlier: their recent sales, moving as their group's did last year.

    ``summary`` comes from :func:`around_last_week` and is read twice. Series
    that ``groups`` doesn't name form one group. Groups that sold nothing in
    the weeks compared with have a NULL forecast.
    """
    series = summary.join(groups.select(key, group_col), key, "left")
    weekly = series.select(F.col(group_col).alias("_group"), "then_qty", F.posexplode("next_qty").alias("_k", "_next"))
    sums = weekly.groupBy("_group", "_k").agg(F.sum("then_qty").alias("category_then"), F.sum("_next").alias("category_next"))
    coming = series.select(key, group_col, "first_week", "recent_qty", F.posexplode("next_qty").alias("_k", "_own"))
    coming = coming.withColumn(date_col, F.date_add(F.lit(as_date(last_week)), (F.col("_k") + 1) * 7)).drop("_own")
    young = coming.where(F.date_sub(date_col, 7 * SEASON_ROWS) < F.col("first_week")).withColumnRenamed("_k", "_week")
    same = F.col(group_col).eqNullSafe(F.col("_group")) & (F.col("_week") == F.col("_k"))
    return young.join(sums, same).select(
        key, date_col, group_col, "recent_qty", "category_then", "category_next",
        (F.col("recent_qty") * F.col("category_next") / F.nullif(F.col("category_then"), F.lit(0))).alias("forecast"))
