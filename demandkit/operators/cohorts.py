"""Choosing which series to forecast: regular sellers, fast growers, samples.

Each selector profiles every item in one grouped aggregate and returns the
profile with a ``selected`` flag, so callers can both filter and see why an
item was rejected. A NULL term in a rule counts as not selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.numeric import ratio, round_half_up


def _all(*conds: Column) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out & c
    return F.coalesce(out, F.lit(False))


def select_regular(daily: DataFrame, years: int = 3, min_mean: float = 10.0, min_share: float = 0.0,
                   keys=("item_id",), date_col: str = "service_date", value_col: str = "qty") -> DataFrame:
    """Profile each daily series and flag regular sellers.

    ``span_days`` = last - first date, ``selling_days`` = rows, ``mean_qty``
    = mean per selling day and ``share`` = selling days / span, both rounded
    half up to two places (share NULL for a one-day span). Selected when the
    span covers ``years`` years of 365 days, the mean exceeds ``min_mean``
    and the share reaches ``min_share``.
    """
    keys = list(keys)
    p = daily.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(F.lit(1)).alias("selling_days"),
        F.sum(value_col).alias("total_qty"),
        F.avg(value_col).alias("_mean"),
    )
    span = F.datediff("last_date", "first_date")
    p = p.select(
        *keys, "first_date", "last_date", span.alias("span_days"), "selling_days", "total_qty",
        round_half_up(F.col("_mean"), 2).alias("mean_qty"),
        round_half_up(ratio(F.col("selling_days"), span), 2).alias("share"),
    )
    sel = _all(F.col("span_days") >= 365 * years, F.col("mean_qty") > min_mean, F.col("share") >= min_share)
    return p.withColumn("selected", sel)


def select_by_daily_rate(daily: DataFrame, days: int = 1095, min_rate: float = 10.0, keys=("item_id",),
                         date_col: str = "service_date", value_col: str = "qty") -> DataFrame:
    """Flag items whose tickets per calendar day over ``days`` exceed ``min_rate``."""
    keys = list(keys)
    p = daily.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"), F.sum(value_col).alias("total_qty")
    )
    p = p.select(
        *keys, "first_date", "last_date", F.datediff("last_date", "first_date").alias("span_days"), "total_qty",
        (F.col("total_qty") / F.lit(float(days))).alias("rate"),
    )
    return p.withColumn("selected", _all(F.col("span_days") >= days, F.col("rate") > min_rate))


def select_trending(daily: DataFrame, target_year: int, min_growth: float = 0.3, min_prior_total: int = 1000,
                    keys=("item_id",), date_col: str = "service_date", value_col: str = "qty") -> DataFrame:
    """Compare monthly totals of ``target_year`` with the year before.

    Months pair when both years have rows. ``g = (cur - prior) / prior``
    (NULL when prior is 0); the mean of ``g``, the prior-weighted growth
    ``sum(g * prior) / sum(prior)`` over months with ``g``, and both totals
    over paired months are returned. One grouped aggregate per month with
    conditional sums replaces a self-join of the two years.
    """
    keys = list(keys)
    y = F.year(date_col)
    d = daily.where(y.isin(target_year, target_year - 1))
    cur_year = F.year(date_col) == target_year
    m = d.groupBy(*keys, F.month(date_col).alias("_m")).agg(
        F.sum(F.when(cur_year, F.col(value_col))).alias("cur"),
        F.sum(F.when(~cur_year, F.col(value_col))).alias("prior"),
        F.count_if(cur_year).alias("_nc"),
        F.count_if(~cur_year).alias("_np"),
    ).where((F.col("_nc") > 0) & (F.col("_np") > 0))
    g = ratio(F.col("cur") - F.col("prior"), F.col("prior"))
    m = m.withColumn("g", g)
    has_g = F.col("g").isNotNull()
    p = m.groupBy(*keys).agg(
        F.avg("g").alias("mean_growth"),
        ratio(F.sum(F.when(has_g, F.col("g") * F.col("prior"))), F.sum(F.when(has_g, F.col("prior")))).alias(
            "weighted_growth"),
        F.sum("cur").cast("long").alias("total_cur"),
        F.sum("prior").cast("long").alias("total_prior"),
    )
    sel = _all(F.col("weighted_growth") >= min_growth, F.col("total_prior") >= min_prior_total)
    return p.withColumn("selected", sel)


def select_low_zero_share(dense: DataFrame, max_share: float = 0.1, keys=("item_id",),
                          value_col: str = "qty") -> DataFrame:
    """Flag dense series whose share of zero periods (4 places) is below ``max_share``."""
    keys = list(keys)
    p = dense.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_weeks"), F.count_if(F.col(value_col) == 0).alias("zero_weeks")
    )
    p = p.withColumn("zero_share", round_half_up(ratio(F.col("zero_weeks"), F.col("n_weeks")), 4))
    return p.withColumn("selected", _all(F.col("zero_share") < max_share))


def sample_keys(series: DataFrame, n: int, seed: int, keys=("item_id",)) -> DataFrame:
    """``min(n, #series)`` distinct series keys drawn without replacement.

    Keys are ordered by a seeded hash, so the draw is uniform over keys,
    repeatable for a seed and independent of partitioning. Only ``n`` keys
    reach the final top-n step.
    """
    keys = list(keys)
    distinct = series.select(*keys).distinct()
    return distinct.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(n)


def sample_series(series: DataFrame, n: int, seed: int, keys=("item_id",)) -> DataFrame:
    """Whole history of a seeded random sample of ``n`` series."""
    chosen = sample_keys(series, n, seed, keys)
    # The sample has at most n keys, a bound set by the caller.
    return series.join(F.broadcast(chosen), list(keys), "left_semi")


def select_complete_series(daily: DataFrame, keys=("item_id",), date_col: str = "service_date") -> DataFrame:
    """Series with a row on every date from their first date to the panel's last date."""
    keys = list(keys)
    panel_end = daily.agg(F.max(date_col)).scalar()
    p = daily.groupBy(*keys).agg(F.min(date_col).alias("first_date"), F.count(F.lit(1)).alias("n_days"))
    return p.where(F.col("n_days") == F.datediff(panel_end, F.col("first_date")) + 1)


def restrict_to_cohort(table: DataFrame, *cohorts: DataFrame, keys=("item_id",)) -> DataFrame:
    """Rows of ``table`` whose keys are in every cohort (chained semi joins)."""
    out = table
    for c in cohorts:
        out = out.join(c.select(*keys), list(keys), "left_semi")
    return out


def cohort_share(flags: DataFrame, cohorts: list[str], base: str) -> DataFrame:
    """How many items each cohort keeps, as a percent of the ``base`` cohort.

    ``flags`` has one row per candidate item and one boolean column per
    cohort; everything is counted in a single aggregate, then unpivoted so
    that every cohort has a row even when it is empty.
    """
    counts = flags.agg(*[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in cohorts])
    long = counts.select(
        F.col(base).alias("_base"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(c).alias("items")) for c in cohorts])).alias("_c"),
    )
    return long.select(
        "_c.cohort", "_c.items", round_half_up(ratio(F.col("_c.items") * 100, F.col("_base")), 2).alias("pct")
    )
