"""Jobs that planners act on: coming demand, missing capacity, closures and markets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import as_date, day_range, midnight
from demandkit.operators import availability as V
from demandkit.operators import baseline as W
from demandkit.operators import forecast as M
from demandkit.operators import history as H
from demandkit.operators import profile as P
from demandkit.operators import sales as S
from demandkit.operators import series as G
from demandkit.operators.bookings import distinct_bookings
from demandkit.plans.availability import STATUS_INTERVALS_SQL
from demandkit.plans.common import (
    ACTIVE_BOOKINGS_SQL, DAILY_SALES_SQL, DENSE_DAILY_SQL, DENSE_WEEKLY_SQL, EXPERIMENT_END, EXPERIMENT_START, EXTRACTION_DAY,
    daily, dense_daily, load, weekly,
)
from demandkit.plans.profile import ENRICH_LOCATION_CATEGORY_SQL
from demandkit.plans.series import YOY_SCALING_FACTOR_SQL, yoy_scaling_factor
from demandkit.session import checkpointed, new_run_dir
from demandkit.sources.sinks import write_parquet


def publish_weekly_forecast(spark: SparkSession, data_dir: str, weeks: int = 13, out_dir: str | None = None) -> DataFrame:
    """Weekly tickets of every item for the quarter after the last known week, stored for planners.

    Writes ``weekly_forecast`` under ``out_dir``; a rerun replaces it.
    """
    path = (out_dir or new_run_dir(spark, "publish_weekly_forecast")) + "/weekly_forecast"
    forecast = W.next_weeks_forecast(yoy_scaling_factor(spark, data_dir), EXPERIMENT_END, weeks)
    write_parquet(forecast, path, overwrite=True)
    return spark.read.parquet(path)


PUBLISH_WEEKLY_FORECAST_SQL = f"""
WITH f AS ({YOY_SCALING_FACTOR_SQL}),
g AS (SELECT item_id, factor, CAST(unnest(generate_series(1, 13)) AS INTEGER) AS weeks_ahead
      FROM f WHERE week_start = DATE '2026-06-01'),
w AS (SELECT *, DATE '2026-06-01' + 7 * weeks_ahead AS week_start FROM g)
SELECT w.item_id, w.week_start, w.weeks_ahead, f.qty AS qty_last_year, w.factor, f.qty * w.factor AS forecast
FROM w LEFT JOIN f ON f.item_id = w.item_id AND f.week_start = w.week_start - 364
"""


def publish_best_daily_forecast(spark: SparkSession, data_dir: str, start=EXPERIMENT_END, horizon: int = 90,
                                out_dir: str | None = None) -> DataFrame:
    """Daily tickets of every tour for the next days, by the seasonal method that did best for it lately.

    Writes ``daily_forecast`` under ``out_dir``; a rerun replaces it.
    """
    path = (out_dir or new_run_dir(spark, "publish_best_daily_forecast")) + "/daily_forecast"
    last = as_date(start) + dt.timedelta(days=horizon - 1)
    series = G.fill_gaps(daily(spark, data_dir, end=start), ["item_id"], "service_date", end=last)
    write_parquet(M.best_seasonal_forecast(series, ["item_id"], "service_date", start, horizon), path, overwrite=True)
    return spark.read.parquet(path)


PUBLISH_BEST_DAILY_FORECAST_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date < DATE '2026-06-01'),
b AS (SELECT item_id, MIN(service_date) AS lo FROM d GROUP BY 1),
g AS (SELECT item_id, CAST(unnest(generate_series(lo, DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day FROM b),
s AS (SELECT g.item_id, g.day, COALESCE(d.qty, 0) AS qty FROM g LEFT JOIN d ON d.item_id = g.item_id AND d.service_date = g.day),
t AS (SELECT item_id, CAST(unnest(generate_series(DATE '2026-03-03', DATE '2026-08-29', INTERVAL 1 DAY)) AS DATE) AS day FROM b),
f AS (SELECT t.*, s.qty, w.qty AS same_weekday, y.qty AS same_date,
        CASE WHEN o.qty IS NULL THEN w.qty WHEN w.qty IS NULL THEN o.qty ELSE (w.qty + o.qty) / 2.0::DOUBLE END AS two_year_mean
      FROM t LEFT JOIN s USING (item_id, day)
      LEFT JOIN s w ON w.item_id = t.item_id AND w.day = t.day - 364
      LEFT JOIN s o ON o.item_id = t.item_id AND o.day = t.day - 728
      LEFT JOIN s y ON y.item_id = t.item_id AND y.day = CAST(t.day - INTERVAL 1 YEAR AS DATE)),
e AS (SELECT item_id, COUNT(*) AS test_days, SUM(abs(same_weekday - qty)) AS e1, SUM(abs(same_date - qty)) AS e2,
        SUM(abs(two_year_mean - qty)) AS e3
      FROM f WHERE day < DATE '2026-06-01' AND same_weekday + same_date + two_year_mean IS NOT NULL GROUP BY 1),
m AS (SELECT item_id, COALESCE(test_days, 0) AS test_days, least(e1, e2, e3) AS test_error,
        CASE WHEN e1 IS NULL OR e1 <= least(e2, e3) THEN 'same_weekday' WHEN e2 <= e3 THEN 'same_date' ELSE 'two_year_mean' END AS method
      FROM b LEFT JOIN e USING (item_id))
SELECT m.item_id, f.day AS service_date, m.method, m.test_days, m.test_error,
       CASE m.method WHEN 'same_weekday' THEN f.same_weekday WHEN 'same_date' THEN f.same_date ELSE f.two_year_mean END AS forecast
FROM m JOIN f USING (item_id) WHERE f.day >= DATE '2026-06-01'
"""


def new_tour_forecast(spark: SparkSession, data_dir: str, weeks: int = 13) -> DataFrame:
    """Weekly tickets of tours too young for a yearly comparison: recent sales, moving as their category did last year.

    Covers the weeks for which :func:`publish_weekly_forecast` has no value a year earlier.
    """
    (tours,) = load(spark, data_dir, "tours")
    lo, hi = S.whole_week_bounds(EXPERIMENT_START, EXPERIMENT_END)
    last = hi - dt.timedelta(days=7)
    summary = checkpointed(W.around_last_week(weekly(spark, data_dir, lo, hi), last, weeks))
    return W.young_series_forecast(summary, tours, last)


NEW_TOUR_FORECAST_SQL = f"""
WITH p AS (SELECT p.item_id, p.week_start, t.category_1 FROM ({PUBLISH_WEEKLY_FORECAST_SQL}) p LEFT JOIN tours t USING (item_id)
           WHERE p.qty_last_year IS NULL),
w AS (SELECT w.*, t.category_1 FROM ({DENSE_WEEKLY_SQL}) w LEFT JOIN tours t USING (item_id)),
r AS (SELECT item_id, SUM(qty) AS qty FROM w WHERE week_start BETWEEN DATE '2026-05-11' AND DATE '2026-06-01' GROUP BY 1),
c AS (SELECT category_1, SUM(qty) AS qty FROM w WHERE week_start BETWEEN DATE '2025-05-12' AND DATE '2025-06-02' GROUP BY 1),
n AS (SELECT category_1, week_start, SUM(qty) AS qty FROM w GROUP BY 1, 2)
SELECT p.item_id, p.week_start, p.category_1, COALESCE(r.qty, 0) AS recent_qty, COALESCE(c.qty, 0) AS category_then,
       COALESCE(n.qty, 0) AS category_next, COALESCE(r.qty, 0) * COALESCE(n.qty, 0) / NULLIF(c.qty, 0)::DOUBLE AS forecast
FROM p LEFT JOIN r USING (item_id) LEFT JOIN c ON c.category_1 IS NOT DISTINCT FROM p.category_1
LEFT JOIN n ON n.category_1 IS NOT DISTINCT FROM p.category_1 AND n.week_start = p.week_start - 364
"""


def pickup_forecast(spark: SparkSession, data_dir: str, snapshot="2025-06-30", horizon: int = 30) -> DataFrame:
    """Final tickets of the next service days, from what is booked and how the past year's bookings built up."""
    (bookings,) = load(spark, data_dir, "bookings")
    day = as_date(snapshot)
    served = day_range("service_ts", day - dt.timedelta(days=364), day + dt.timedelta(days=horizon + 1))
    columns = ["booking_id", "item_id", "service_ts", "booked_ts", "cancelled_ts", "qty"]
    return H.pickup_forecast(distinct_bookings(bookings.select(*columns).where(served)), day, horizon)


PICKUP_FORECAST_SQL = """
WITH b AS (SELECT DISTINCT * REPLACE (COALESCE(qty, 0) AS qty) FROM bookings
           WHERE service_ts >= TIMESTAMP '2024-07-01' AND service_ts < TIMESTAMP '2025-07-31'),
l AS (SELECT CAST(unnest(generate_series(0, 30)) AS INTEGER) AS n),
c AS (SELECT item_id, n, CAST(service_ts AS DATE) AS d, SUM(qty) AS q FROM b CROSS JOIN l
      WHERE CAST(booked_ts AS DATE) <= CAST(service_ts AS DATE) - n
        AND (cancelled_ts IS NULL OR CAST(cancelled_ts AS DATE) > CAST(service_ts AS DATE) - n)
      GROUP BY 1, 2, 3),
t AS (SELECT item_id, n, SUM(q) AS q FROM c WHERE d <= DATE '2025-06-30' GROUP BY 1, 2),
g AS (SELECT t.item_id, l.n, DATE '2025-06-30' + l.n AS d, t.q FROM t CROSS JOIN l WHERE t.n = 0 AND l.n > 0)
SELECT g.item_id, g.d AS service_date, g.n AS days_before, COALESCE(o.q, 0) AS on_books,
       COALESCE(o.q, 0) * g.q / NULLIF(t.q, 0)::DOUBLE AS forecast, COALESCE(a.q, 0) AS actual
FROM g LEFT JOIN t ON t.item_id = g.item_id AND t.n = g.n
LEFT JOIN c o ON o.item_id = g.item_id AND o.n = g.n AND o.d = g.d
LEFT JOIN c a ON a.item_id = g.item_id AND a.n = 0 AND a.d = g.d
"""


def capacity_shortfall(spark: SparkSession, data_dir: str, as_of=EXTRACTION_DAY) -> DataFrame:
    """Coming item-days of the latest forecast run with the tickets sold, the places left and the demand beyond both."""
    archive, slots = load(spark, data_dir, "forecast_archive", "slot_history")
    keys = ["item_id", "service_date"]
    latest = F.col("snapshot_date") == archive.agg(F.max("snapshot_date")).scalar()
    run = archive.select(*keys, "snapshot_date", "forecast").where(latest & (F.col("service_date") >= F.lit(as_date(as_of))))
    sold = daily(spark, data_dir, start=as_of).select(*keys, F.col("qty").alias("booked"))
    rows = run.join(sold, keys, "left").join(V.places_left(slots, as_of, midnight(as_of)), keys, "left").fillna(0, ["booked"])
    beyond = F.col("forecast") - F.col("booked") - F.col("places_left")
    return rows.withColumn("shortfall", F.when(beyond < 0, F.lit(0.0)).otherwise(beyond))


CAPACITY_SHORTFALL_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
s AS (SELECT item_id, CAST(slot_ts AS DATE) AS service_date, SUM(CASE WHEN is_available THEN vacancies ELSE 0 END) AS places_left
      FROM slot_history WHERE NOT is_deletion AND valid_from <= TIMESTAMP '2026-07-01'
        AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-07-01') GROUP BY 1, 2)
SELECT a.item_id, a.service_date, a.snapshot_date, a.forecast, COALESCE(d.qty, 0) AS booked, s.places_left,
       CASE WHEN a.forecast - COALESCE(d.qty, 0) - s.places_left < 0 THEN 0
            ELSE a.forecast - COALESCE(d.qty, 0) - s.places_left END AS shortfall
FROM forecast_archive a LEFT JOIN d USING (item_id, service_date) LEFT JOIN s USING (item_id, service_date)
WHERE a.snapshot_date = (SELECT MAX(snapshot_date) FROM forecast_archive) AND a.service_date >= DATE '2026-07-01'
"""


def mask_offline_days(spark: SparkSession, data_dir: str, as_of=EXTRACTION_DAY) -> DataFrame:
    """The dense daily series with days without sales blanked where the tour was offline, so closures don't look like low demand."""
    (log,) = load(spark, data_dir, "status_log")
    return V.mask_offline_days(dense_daily(spark, data_dir), log, as_of)


MASK_OFFLINE_DAYS_SQL = f"""
WITH i AS (SELECT * FROM ({STATUS_INTERVALS_SQL}) WHERE is_online),
s AS (SELECT item_id, service_date, qty FROM ({DENSE_DAILY_SQL}) WHERE service_date < DATE '2026-07-01'),
m AS (SELECT s.item_id, s.service_date,
        SUM(epoch(least(i.valid_to, s.service_date + INTERVAL 1 DAY)) - epoch(greatest(i.valid_from, CAST(s.service_date AS TIMESTAMP)))) / 60.0 AS minutes
      FROM s JOIN i ON i.item_id = s.item_id AND i.valid_from < s.service_date + INTERVAL 1 DAY AND i.valid_to > CAST(s.service_date AS TIMESTAMP)
      GROUP BY 1, 2),
o AS (SELECT s.*, CASE WHEN s.item_id IN (SELECT item_id FROM status_log) THEN COALESCE(m.minutes, 0) END AS online_minutes
      FROM s LEFT JOIN m USING (item_id, service_date))
SELECT *, CASE WHEN qty = 0 AND online_minutes = 0 THEN NULL ELSE qty END AS target FROM o
"""


def location_category_demand(spark: SparkSession, data_dir: str, start=EXPERIMENT_START, end=EXPERIMENT_END) -> DataFrame:
    """Weekly tickets and growth on the year before of each location and category, to see which markets grow."""
    tours, locations = load(spark, data_dir, "tours", "locations")
    lo, hi = S.whole_week_bounds(start, end)
    labels = P.enrich_location_category(tours, locations)
    return P.group_weekly_demand(weekly(spark, data_dir, lo, hi), labels, lo, hi - dt.timedelta(days=7))


LOCATION_CATEGORY_DEMAND_SQL = f"""
WITH w AS (SELECT item_id, CAST(date_trunc('week', service_ts) AS DATE) AS week_start, SUM(qty) AS qty FROM ({ACTIVE_BOOKINGS_SQL})
           WHERE service_ts >= TIMESTAMP '2022-12-26' AND service_ts < TIMESTAMP '2026-06-08' GROUP BY 1, 2),
l AS (SELECT COALESCE(e.label, '') AS label, w.* FROM w LEFT JOIN ({ENRICH_LOCATION_CATEGORY_SQL}) e USING (item_id)),
g AS (SELECT label, CAST(unnest(generate_series(DATE '2022-12-26', DATE '2026-06-01', INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM (SELECT DISTINCT label FROM l)),
d AS (SELECT g.label, g.week_start, COALESCE(SUM(l.qty), 0) AS qty, COUNT(l.item_id) AS selling_items
      FROM g LEFT JOIN l USING (label, week_start) GROUP BY 1, 2),
y AS (SELECT *, lag(qty, 52) OVER (PARTITION BY label ORDER BY week_start) AS qty_last_year FROM d)
SELECT *, (qty - qty_last_year) / NULLIF(qty_last_year, 0)::DOUBLE AS growth FROM y
"""
