"""Shared inputs of the jobs: table loading and the standard demand series.

Where a job takes ``data_dir``, a :class:`~demandkit.sources.tables.Catalog`
serves as well as a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from demandkit.functions.dates import DateLike
from demandkit.operators import sales as S
from demandkit.operators import series as G
from demandkit.sources.tables import Source, read_table

# Standard experiment window: service dates from the start of 2023 until
# June 2026, widened to whole Monday-start weeks.
EXPERIMENT_START = "2023-01-01"
EXPERIMENT_END = "2026-06-01"
EXTRACTION_DAY = "2026-07-01"


def load(spark: SparkSession, data_dir: Source, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def active_sales(spark: SparkSession, data_dir: str, start: DateLike | None = None, end: DateLike | None = None,
                 end_inclusive: bool = False, where: Column | None = None) -> DataFrame:
    """Active bookings; ``where`` filters before copies are removed, so it reaches the scan."""
    bookings, statuses = load(spark, data_dir, "bookings", "statuses")
    if where is not None:
        bookings = bookings.where(where)
    return S.active_sales(bookings, statuses, start, end, end_inclusive)


def daily(spark: SparkSession, data_dir: str, start: DateLike | None = None, end: DateLike | None = None,
          end_inclusive: bool = False, where: Column | None = None) -> DataFrame:
    """Daily active tickets per item and service date."""
    return S.daily_sales(active_sales(spark, data_dir, start, end, end_inclusive, where))


def weekly(spark: SparkSession, data_dir: str, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    return S.weekly_sales(active_sales(spark, data_dir, start, end))


def dense_daily(spark: SparkSession, data_dir: str, before: DateLike | None = None) -> DataFrame:
    """Every day from each item's first to last active sale (served ``before`` a date), missing as 0."""
    return G.fill_gaps(daily(spark, data_dir, end=before), ["item_id"], "service_date")


def dense_weekly(spark: SparkSession, data_dir: str, start: DateLike = EXPERIMENT_START,
                 end: DateLike = EXPERIMENT_END) -> DataFrame:
    """The experiment's dense weekly series.

    Service dates in the range widened to whole weeks; each item from its
    first week with sales through the last week that ends by the widened
    end, zero-filled and flagged.
    """
    lo, hi = S.whole_week_bounds(start, end)
    return G.fill_gaps_until(weekly(spark, data_dir, lo, hi), ["item_id"], "week_start", hi)


# DuckDB statements shared by the SQL checks of many jobs. Copies of a
# booking are identical rows, so DISTINCT keeps each booking once.
ACTIVE_BOOKINGS_SQL = (
    "SELECT DISTINCT * FROM bookings WHERE status_id IN "
    "(SELECT status_id FROM statuses WHERE status_name = 'active')"
)
DAILY_SALES_SQL = (
    "SELECT item_id, CAST(service_ts AS DATE) AS service_date, SUM(qty) AS qty "
    f"FROM ({ACTIVE_BOOKINGS_SQL}) GROUP BY 1, 2"
)
DENSE_DAILY_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
b AS (SELECT item_id, MIN(service_date) AS lo, MAX(service_date) AS hi FROM d GROUP BY 1),
g AS (SELECT item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS service_date FROM b)
SELECT g.item_id, g.service_date, COALESCE(d.qty, 0) AS qty, d.qty IS NULL AS is_imputed
FROM g LEFT JOIN d USING (item_id, service_date)
"""
DENSE_WEEKLY_SQL = f"""
WITH w AS (
  SELECT item_id, CAST(date_trunc('week', service_ts) AS DATE) AS week_start, SUM(qty) AS qty
  FROM ({ACTIVE_BOOKINGS_SQL})
  WHERE service_ts >= TIMESTAMP '2022-12-26' AND service_ts < TIMESTAMP '2026-06-08'
  GROUP BY 1, 2),
b AS (SELECT item_id, MIN(week_start) AS lo FROM w GROUP BY 1),
g AS (SELECT item_id, CAST(unnest(generate_series(lo, DATE '2026-06-01', INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM b WHERE lo <= DATE '2026-06-01')
SELECT g.item_id, g.week_start, COALESCE(w.qty, 0) AS qty, w.qty IS NULL AS is_imputed
FROM g LEFT JOIN w USING (item_id, week_start)
"""
