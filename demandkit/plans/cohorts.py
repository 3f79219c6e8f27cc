"""Cohort jobs: which items are worth forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import add_months, as_date
from demandkit.operators import cohorts as C
from demandkit.plans.common import (
    DAILY_SALES_SQL,
    DENSE_WEEKLY_SQL,
    EXPERIMENT_END,
    daily,
    dense_weekly,
    load,
)
from demandkit.session import checkpointed, new_run_dir
from demandkit.sources.sinks import write_parquet


def regular_range(end=EXPERIMENT_END, years: int = 3, buffer_months: int = 6):
    e = as_date(end)
    return add_months(e, -(12 * years + buffer_months)), e


def select_regular(spark: SparkSession, data_dir: str, end=EXPERIMENT_END, years: int = 3, buffer_months: int = 6,
                   min_mean: float = 10.0, min_share: float = 0.0, out_dir: str | None = None,
                   created_at: dt.datetime | None = None) -> DataFrame:
    """Profile items over three and a half years and flag regular sellers.

    The selected cohort is written with its range and creation time.
    """
    lo, hi = regular_range(end, years, buffer_months)
    prof = checkpointed(C.select_regular(daily(spark, data_dir, lo, hi), years, min_mean, min_share))
    out = out_dir or new_run_dir(spark, "select_regular")
    stamp = (created_at or dt.datetime.now()).replace(microsecond=0).isoformat(sep=" ")
    cohort = prof.where("selected").select(
        "item_id", F.lit(lo).alias("range_start"), F.lit(hi).alias("range_end"),
        F.lit(stamp).cast("timestamp_ntz").alias("created_ts"))
    write_parquet(cohort, f"{out}/cohort", overwrite=True)
    return prof


SELECT_REGULAR_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date >= DATE '2022-12-01' AND service_date < DATE '2026-06-01'),
p AS (SELECT item_id, MIN(service_date) AS first_date, MAX(service_date) AS last_date,
        CAST(MAX(service_date) - MIN(service_date) AS INTEGER) AS span_days, COUNT(*) AS selling_days,
        SUM(qty) AS total_qty, round(CAST(AVG(qty) AS DECIMAL(38, 10)), 2) AS mean_qty,
        round(CAST(COUNT(*) AS DECIMAL(38, 10)) / NULLIF(MAX(service_date) - MIN(service_date), 0), 2) AS share
      FROM d GROUP BY 1)
SELECT *, COALESCE(span_days >= 1095 AND mean_qty > 10 AND share >= 0, false) AS selected FROM p
"""


def select_by_daily_rate(spark: SparkSession, data_dir: str, end=EXPERIMENT_END, months: int = 42,
                         days: int = 1095, min_rate: float = 10.0) -> DataFrame:
    """Flag items whose tickets per calendar day exceed a rate (range ends inclusive)."""
    e = as_date(end)
    return C.select_by_daily_rate(daily(spark, data_dir, add_months(e, -months), e, end_inclusive=True), days, min_rate)


SELECT_BY_DAILY_RATE_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date BETWEEN DATE '2022-12-01' AND DATE '2026-06-01')
SELECT item_id, MIN(service_date) AS first_date, MAX(service_date) AS last_date,
       CAST(MAX(service_date) - MIN(service_date) AS INTEGER) AS span_days, SUM(qty) AS total_qty,
       SUM(qty) / 1095.0 AS rate,
       COALESCE(MAX(service_date) - MIN(service_date) >= 1095 AND SUM(qty) / 1095.0 > 10, false) AS selected
FROM d GROUP BY 1
"""


def select_trending(spark: SparkSession, data_dir: str, target_year: int = 2025, min_growth: float = 0.3,
                    min_prior_total: int = 1000) -> DataFrame:
    """Flag items whose monthly tickets grew fast from the prior year."""
    lo, hi = dt.date(target_year - 1, 1, 1), dt.date(target_year + 1, 1, 1)
    return C.select_trending(daily(spark, data_dir, lo, hi), target_year, min_growth, min_prior_total)


SELECT_TRENDING_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date >= DATE '2024-01-01' AND service_date < DATE '2026-01-01'),
c AS (SELECT item_id, month(service_date) AS m, SUM(qty) AS cur FROM d WHERE year(service_date) = 2025 GROUP BY 1, 2),
p AS (SELECT item_id, month(service_date) AS m, SUM(qty) AS prior FROM d WHERE year(service_date) = 2024 GROUP BY 1, 2),
j AS (SELECT c.item_id, c.cur, p.prior,
             CASE WHEN p.prior = 0 THEN NULL ELSE (c.cur - p.prior) / CAST(p.prior AS DOUBLE) END AS g
      FROM c JOIN p USING (item_id, m)),
a AS (SELECT item_id, AVG(g) AS mean_growth,
             SUM(g * prior) FILTER (WHERE g IS NOT NULL) / NULLIF(SUM(prior) FILTER (WHERE g IS NOT NULL), 0) AS weighted_growth,
             SUM(cur) AS total_cur, SUM(prior) AS total_prior FROM j GROUP BY 1)
SELECT *, COALESCE(weighted_growth >= 0.3 AND total_prior >= 1000, false) AS selected FROM a
"""


def select_low_zero_share(spark: SparkSession, data_dir: str, max_share: float = 0.1) -> DataFrame:
    """Flag items whose dense weekly series has few zero weeks."""
    return C.select_low_zero_share(dense_weekly(spark, data_dir), max_share)


SELECT_LOW_ZERO_SHARE_SQL = f"""
SELECT item_id, COUNT(*) AS n_weeks, COUNT(*) FILTER (WHERE qty = 0) AS zero_weeks,
       round(CAST(COUNT(*) FILTER (WHERE qty = 0) AS DECIMAL(38, 10)) / COUNT(*), 4) AS zero_share,
       round(CAST(COUNT(*) FILTER (WHERE qty = 0) AS DECIMAL(38, 10)) / COUNT(*), 4) < 0.1 AS selected
FROM ({DENSE_WEEKLY_SQL}) GROUP BY 1
"""


def sample_series(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Whole daily history of a seeded random sample of items."""
    return C.sample_series(daily(spark, data_dir), n, seed)


def select_complete_series(spark: SparkSession, data_dir: str, start="2023-01-01", end=EXPERIMENT_END) -> DataFrame:
    """Items whose daily series has no missing day through the panel's last date."""
    return C.select_complete_series(daily(spark, data_dir, start, end))


SELECT_COMPLETE_SERIES_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date >= DATE '2023-01-01' AND service_date < DATE '2026-06-01'),
L AS (SELECT MAX(service_date) AS l FROM d)
SELECT item_id, MIN(service_date) AS first_date, COUNT(*) AS n_days FROM d GROUP BY 1
HAVING COUNT(*) = (SELECT l FROM L) - MIN(service_date) + 1
"""


def restrict_to_cohort(spark: SparkSession, data_dir: str, end=EXPERIMENT_END) -> DataFrame:
    """Daily rows of regular items that also appear in the forecast archive."""
    lo, hi = regular_range(end)
    series = daily(spark, data_dir, lo, hi)
    regular = C.select_regular(series).where("selected")
    (archive,) = load(spark, data_dir, "forecast_archive")
    return C.restrict_to_cohort(series, regular, archive)


RESTRICT_TO_COHORT_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date >= DATE '2022-12-01' AND service_date < DATE '2026-06-01')
SELECT * FROM d WHERE item_id IN (SELECT item_id FROM ({SELECT_REGULAR_SQL}) WHERE selected)
  AND item_id IN (SELECT item_id FROM forecast_archive)
"""


def cohort_share(spark: SparkSession, data_dir: str, end=EXPERIMENT_END) -> DataFrame:
    """Items kept by each successive cohort, as a percent of all candidates.

    Bookings are scanned and de-duplicated once: one daily roll-up covers
    both ranges and is written to the shared folder; the regular cohort
    reads its days from it and the weekly series is summed from the same
    daily rows.
    """
    from demandkit.functions.dates import week_start
    from demandkit.operators import series as G
    from demandkit.operators import sales as S
    from demandkit.plans.common import EXPERIMENT_START

    lo, hi = regular_range(end)
    wlo, whi = S.whole_week_bounds(EXPERIMENT_START, end)
    both = checkpointed(daily(spark, data_dir, min(lo, wlo), max(hi, whi)))
    d = F.col("service_date")
    daily_rows = both.where((d >= F.lit(lo)) & (d < F.lit(hi)))
    weekly_rows = both.where((d >= F.lit(wlo)) & (d < F.lit(whi))).groupBy(
        "item_id", week_start("service_date").alias("week_start")).agg(F.sum("qty").alias("qty"))
    dense = G.fill_gaps_until(weekly_rows, ["item_id"], "week_start", whi)
    regular = C.select_regular(daily_rows).select("item_id", F.col("selected").alias("regular"))
    low_zero = C.select_low_zero_share(dense).select("item_id", F.col("selected").alias("lz"))
    flags = regular.join(low_zero, "item_id", "left").select(
        F.lit(True).alias("all"), "regular", (F.col("regular") & F.coalesce(F.col("lz"), F.lit(False))).alias(
            "regular_low_zero"))
    return C.cohort_share(flags, ["all", "regular", "regular_low_zero"], "all")


COHORT_SHARE_SQL = f"""
WITH r AS ({SELECT_REGULAR_SQL}), z AS ({SELECT_LOW_ZERO_SHARE_SQL}),
c AS (SELECT 'all' AS cohort, COUNT(*) AS items FROM r
      UNION ALL SELECT 'regular', COUNT(*) FILTER (WHERE selected) FROM r
      UNION ALL SELECT 'regular_low_zero', COUNT(*) FROM r JOIN z USING (item_id) WHERE r.selected AND z.selected)
SELECT cohort, items, round(CAST(100 * items AS DECIMAL(38, 10)) / NULLIF((SELECT COUNT(*) FROM r), 0), 2) AS pct FROM c
"""
