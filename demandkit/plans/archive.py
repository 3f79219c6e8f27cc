"""Jobs over the forecast archive and its comparison with booked sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import as_date
from demandkit.operators import archive as A
from demandkit.plans.common import DAILY_SALES_SQL, daily, load


def forecast_snapshot(spark: SparkSession, data_dir: str, snapshot="2025-06-01", start="2025-06-01",
                      end="2025-09-01") -> DataFrame:
    """One archived run for service dates in a half-open range."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    return A.forecast_snapshot(archive, snapshot, start, end)


FORECAST_SNAPSHOT_SQL = """
SELECT * FROM forecast_archive WHERE snapshot_date = DATE '2025-06-01'
  AND service_date >= DATE '2025-06-01' AND service_date < DATE '2025-09-01'
"""


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    (archive,) = load(spark, data_dir, "forecast_archive")
    return A.snapshot_dates(archive)


SNAPSHOT_DATES_SQL = "SELECT DISTINCT snapshot_date FROM forecast_archive ORDER BY 1"


def monthly_snapshots(spark: SparkSession, data_dir: str, start="2025-01-01", end="2026-07-01") -> DataFrame:
    """The last run of each month in a range."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    return A.monthly_snapshots(archive, start, end)


MONTHLY_SNAPSHOTS_SQL = """
SELECT CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
       MAX(snapshot_date) AS snapshot_date
FROM forecast_archive WHERE snapshot_date >= DATE '2025-01-01' AND snapshot_date < DATE '2026-07-01' GROUP BY 1, 2
"""


def forecast_snapshots(spark: SparkSession, data_dir: str, runs_start="2025-01-01", runs_end="2026-01-01",
                       start="2025-01-01", end="2026-04-01") -> DataFrame:
    """Archive rows of the last run of each month, with the run's year and month."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    runs = A.monthly_snapshots(archive, runs_start, runs_end)
    return A.forecast_snapshots(archive, runs, start, end).select(
        "snapshot_date", "year", "month", "service_date", "item_id", "growth_rate", "forecast", "actual")


FORECAST_SNAPSHOTS_SQL = f"""
WITH r AS ({MONTHLY_SNAPSHOTS_SQL.replace("DATE '2026-07-01'", "DATE '2026-01-01'")})
SELECT a.snapshot_date, r.year, r.month, a.service_date, a.item_id, a.growth_rate, a.forecast, a.actual
FROM forecast_archive a JOIN r USING (snapshot_date)
WHERE a.service_date >= DATE '2025-01-01' AND a.service_date < DATE '2026-04-01'
"""


def served_between(archive: DataFrame) -> tuple:
    """First and last service date of archive rows, to bound the bookings read beside them."""
    first, last = archive.agg(F.min("service_date"), F.max("service_date")).first()
    return (first, last) if first else ("1970-01-01", "1970-01-01")


def aligned(spark: SparkSession, data_dir: str, snapshot="2026-01-01", season_days: int = 364) -> DataFrame:
    """A run's forecasts next to booked sales and a same-weekday-last-year forecast."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    run = archive.where(F.col("snapshot_date") == F.lit(snapshot).cast("date"))
    first, last = served_between(run)
    d = daily(spark, data_dir, as_date(first) - dt.timedelta(days=season_days), last, end_inclusive=True)
    model = d.select("item_id", F.date_add("service_date", season_days).alias("service_date"),
                     F.col("qty").alias("forecast_model"))
    return A.align_forecasts(run, d, model)


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(spark, data_dir)


ALIGN_FORECASTS_SQL = f"""
WITH d AS ({DAILY_SALES_SQL})
SELECT a.item_id, a.service_date, d.qty AS actual_sales, a.actual AS actual_archive, m.qty AS forecast_model,
       a.forecast AS forecast_archive
FROM forecast_archive a JOIN d ON d.item_id = a.item_id AND d.service_date = a.service_date
LEFT JOIN d m ON m.item_id = a.item_id AND m.service_date = a.service_date - 364
WHERE a.snapshot_date = DATE '2026-01-01'
"""


def reconcile_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often archived actuals disagree with tickets from bookings."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    return A.reconcile_actuals(archive, daily(spark, data_dir, *served_between(archive), end_inclusive=True))


RECONCILE_ACTUALS_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
j AS (SELECT a.actual, d.qty FROM forecast_archive a JOIN d USING (item_id, service_date))
SELECT COUNT(*) AS matched_rows, COUNT(*) FILTER (WHERE actual IS DISTINCT FROM qty) AS mismatched_rows,
       COUNT(*) FILTER (WHERE actual IS DISTINCT FROM qty) / NULLIF(COUNT(*), 0)::DOUBLE AS mismatch_share
FROM j
"""


def forecast_coverage(spark: SparkSession, data_dir: str, before="2026-07-01") -> DataFrame:
    """Coverage of the archive by booked sales, and uncovered rows reporting tickets."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    return A.forecast_coverage(archive, daily(spark, data_dir, *served_between(archive), end_inclusive=True), before)


FORECAST_COVERAGE_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
j AS (SELECT a.item_id, a.actual, d.item_id IS NOT NULL AS m FROM forecast_archive a
      LEFT JOIN d USING (item_id, service_date) WHERE a.service_date < DATE '2026-07-01')
SELECT COUNT(*) AS archive_rows, COUNT(*) FILTER (WHERE m) AS matched_rows,
       COUNT(*) FILTER (WHERE m) / NULLIF(COUNT(*), 0)::DOUBLE AS matched_share,
       COUNT(*) FILTER (WHERE NOT m AND actual IS NOT NULL AND actual <> 0) AS orphan_nonzero_rows,
       COUNT(*) FILTER (WHERE NOT m AND actual IS NOT NULL AND actual <> 0) / NULLIF(COUNT(*), 0)::DOUBLE AS orphan_nonzero_share,
       COUNT(DISTINCT item_id) FILTER (WHERE m) AS matched_items
FROM j
"""


def archive_accuracy_by_snapshot(spark: SparkSession, data_dir: str, start="2025-01-01",
                                 end="2026-07-01") -> DataFrame:
    """WAPE, bias and coverage of each month's last archived run."""
    (archive,) = load(spark, data_dir, "forecast_archive")
    runs = A.monthly_snapshots(archive, start, end).select("snapshot_date")
    rows = archive.join(runs, "snapshot_date", "left_semi")
    return A.accuracy_by_run(rows)


ARCHIVE_ACCURACY_BY_SNAPSHOT_SQL = f"""
WITH r AS ({MONTHLY_SNAPSHOTS_SQL}),
a AS (SELECT * FROM forecast_archive WHERE snapshot_date IN (SELECT snapshot_date FROM r))
SELECT snapshot_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE forecast IS NOT NULL AND actual IS NOT NULL) AS scored_rows,
       SUM(abs(forecast - actual)) FILTER (WHERE forecast IS NOT NULL AND actual IS NOT NULL)
         / NULLIF(SUM(actual) FILTER (WHERE forecast IS NOT NULL AND actual IS NOT NULL), 0) AS wape,
       SUM(forecast - actual) FILTER (WHERE forecast IS NOT NULL AND actual IS NOT NULL)
         / NULLIF(SUM(actual) FILTER (WHERE forecast IS NOT NULL AND actual IS NOT NULL), 0) AS bias
FROM a GROUP BY 1
"""
