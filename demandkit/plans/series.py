"""Jobs that clean and profile the demand series and build the weekly baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import baseline as W
from demandkit.operators import metrics as M
from demandkit.operators import sales as S
from demandkit.operators import series as G
from demandkit.plans.common import (
    ACTIVE_BOOKINGS_SQL,
    DAILY_SALES_SQL,
    DENSE_DAILY_SQL,
    DENSE_WEEKLY_SQL,
    EXPERIMENT_END,
    EXPERIMENT_START,
    active_sales,
    daily,
    dense_daily,
    dense_weekly,
    load,
    weekly,
)

WEEKLY_SQL = (
    "SELECT item_id, CAST(date_trunc('week', service_ts) AS DATE) AS week_start, SUM(qty) AS qty "
    f"FROM ({ACTIVE_BOOKINGS_SQL}) GROUP BY 1, 2"
)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily series dense from its first to its last sale."""
    return dense_daily(spark, data_dir)


FILL_GAPS_SQL = DENSE_DAILY_SQL


def fill_gaps_until(spark: SparkSession, data_dir: str, end=EXPERIMENT_END) -> DataFrame:
    """Each weekly series dense through the last week complete before ``end``."""
    return G.fill_gaps_until(weekly(spark, data_dir), ["item_id"], "week_start", end)


FILL_GAPS_UNTIL_SQL = f"""
WITH w AS ({WEEKLY_SQL}),
b AS (SELECT item_id, MIN(week_start) AS lo FROM w GROUP BY 1),
g AS (SELECT item_id, CAST(unnest(generate_series(lo, DATE '2026-05-25', INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM b WHERE lo <= DATE '2026-05-25')
SELECT g.item_id, g.week_start, COALESCE(w.qty, 0) AS qty, w.qty IS NULL AS is_imputed
FROM g LEFT JOIN w USING (item_id, week_start)
"""


def fill_gaps_through(spark: SparkSession, data_dir: str, end=EXPERIMENT_END) -> DataFrame:
    """Each weekly series dense through ``end`` inclusive; only inserted weeks flagged."""
    return G.fill_gaps_through(weekly(spark, data_dir), ["item_id"], "week_start", end)


FILL_GAPS_THROUGH_SQL = f"""
WITH w AS ({WEEKLY_SQL}),
b AS (SELECT item_id, MIN(week_start) AS lo FROM w GROUP BY 1),
g AS (SELECT item_id, CAST(unnest(generate_series(lo, DATE '2026-06-01', INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM b WHERE lo <= DATE '2026-06-01')
SELECT g.item_id, g.week_start, COALESCE(w.qty, 0) AS qty, w.item_id IS NULL AS is_imputed
FROM g LEFT JOIN w USING (item_id, week_start)
"""


def fill_grid(spark: SparkSession, data_dir: str, start="2022-12-26", end=EXPERIMENT_END) -> DataFrame:
    """Every weekly series with a row on the shared grid, over the whole grid."""
    return G.fill_grid(weekly(spark, data_dir), ["item_id"], "week_start", start, end)


FILL_GRID_SQL = f"""
WITH w AS (SELECT * FROM ({WEEKLY_SQL}) WHERE week_start BETWEEN DATE '2022-12-26' AND DATE '2026-06-01'),
i AS (SELECT DISTINCT item_id FROM w),
g AS (SELECT item_id, CAST(unnest(generate_series(DATE '2022-12-26', DATE '2026-06-01', INTERVAL 7 DAY)) AS DATE)
      AS week_start FROM i)
SELECT g.item_id, g.week_start, COALESCE(w.qty, 0) AS qty, w.qty IS NULL AS is_imputed
FROM g LEFT JOIN w USING (item_id, week_start)
"""


def detect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, whether its weekly series misses or repeats a week."""
    return G.detect_gaps(weekly(spark, data_dir), ["item_id"], "week_start")


DETECT_GAPS_SQL = f"""
WITH w AS ({WEEKLY_SQL}),
l AS (SELECT item_id, week_start - lag(week_start) OVER (PARTITION BY item_id ORDER BY week_start) AS gap FROM w)
SELECT item_id, COALESCE(bool_or(gap IS NOT NULL AND gap <> 7), false) AS has_gaps FROM l GROUP BY 1
"""


def trim_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared weekly grid with each series' leading zero weeks dropped."""
    return G.trim_leading_zeros(fill_grid(spark, data_dir), ["item_id"], "week_start")


TRIM_LEADING_ZEROS_SQL = f"""
WITH g AS ({FILL_GRID_SQL}),
f AS (SELECT item_id, MIN(week_start) FILTER (WHERE qty <> 0) AS first_nonzero FROM g GROUP BY 1)
SELECT g.*, f.first_nonzero FROM g JOIN f USING (item_id) WHERE g.week_start >= f.first_nonzero
"""


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior missing days of each daily series filled on a straight line."""
    return G.interpolate_linear(daily(spark, data_dir), ["item_id"], "service_date")


INTERPOLATE_LINEAR_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
k AS (SELECT item_id, service_date, qty FROM d WHERE qty IS NOT NULL),
b AS (SELECT item_id, MIN(service_date) AS lo, MAX(service_date) AS hi FROM k GROUP BY 1),
g AS (SELECT item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS service_date FROM b),
j AS (
  SELECT g.item_id, g.service_date, k.qty,
    (SELECT max(k2.service_date) FROM k k2 WHERE k2.item_id = g.item_id AND k2.service_date <= g.service_date) AS dp,
    (SELECT min(k2.service_date) FROM k k2 WHERE k2.item_id = g.item_id AND k2.service_date >= g.service_date) AS dn
  FROM g LEFT JOIN k USING (item_id, service_date))
SELECT j.item_id, j.service_date,
  CASE WHEN j.qty IS NOT NULL THEN CAST(j.qty AS DOUBLE)
       ELSE p.qty + (n.qty - p.qty) * (j.service_date - j.dp) / CAST(j.dn - j.dp AS DOUBLE) END AS qty,
  j.qty IS NULL AS is_interpolated
FROM j JOIN k p ON p.item_id = j.item_id AND p.service_date = j.dp
       JOIN k n ON n.item_id = j.item_id AND n.service_date = j.dn
"""


def describe_series(spark: SparkSession, data_dir: str, start=EXPERIMENT_START, end=EXPERIMENT_END) -> DataFrame:
    """Start, end, length through the panel end, and missing days per item."""
    return G.describe_series(daily(spark, data_dir, start, end), ["item_id"], "service_date")


DESCRIBE_SERIES_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_SALES_SQL})
           WHERE service_date >= DATE '2023-01-01' AND service_date < DATE '2026-06-01'),
L AS (SELECT max(service_date) AS l FROM d)
SELECT item_id, MIN(service_date) AS start_date, MAX(service_date) AS end_date,
       CAST((SELECT l FROM L) - MIN(service_date) + 1 AS INTEGER) AS length,
       (SELECT l FROM L) - MIN(service_date) + 1 - COUNT(*) AS missing
FROM d GROUP BY 1
"""


def build_dataset(spark: SparkSession, data_dir: str, start=EXPERIMENT_START, end=EXPERIMENT_END,
                  out_dir: str | None = None, horizon_weeks: int = 13) -> DataFrame:
    """Experiment job: write every staged table and return the dense weekly series.

    Staged under ``out_dir``: daily and weekly sales over the widened range,
    the dense daily and weekly series, the inference table (each dense
    weekly series extended by ``horizon_weeks`` weeks with NULL quantity) and
    the weekly baseline factors. Every table is overwritten, so a rerun
    replaces the experiment's output.
    """
    from demandkit.session import new_run_dir
    from demandkit.sources.sinks import write_parquet

    out = out_dir or new_run_dir(spark, "build_dataset")
    lo, hi = S.whole_week_bounds(start, end)
    sales = active_sales(spark, data_dir, lo, hi)
    daily_rows = S.daily_sales(sales)
    weekly_rows = S.weekly_sales(sales)
    write_parquet(daily_rows, f"{out}/daily_sales", overwrite=True)
    write_parquet(weekly_rows, f"{out}/weekly_sales", overwrite=True)
    staged_daily = spark.read.parquet(f"{out}/daily_sales")
    staged_weekly = spark.read.parquet(f"{out}/weekly_sales")
    write_parquet(G.fill_gaps(staged_daily, ["item_id"], "service_date", end=G.last_complete_period(hi, 1)),
                  f"{out}/daily_dense", overwrite=True)
    write_parquet(G.fill_gaps_until(staged_weekly, ["item_id"], "week_start", hi), f"{out}/weekly_dense",
                  overwrite=True)
    dense = spark.read.parquet(f"{out}/weekly_dense")
    last = G.last_complete_period(hi, 7)
    future = (
        dense.select("item_id").distinct()
        .select("item_id", F.explode(F.sequence(F.date_add(F.lit(last), 7), F.date_add(F.lit(last), 7 * horizon_weeks),
                                                F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
        .select("item_id", "week_start", F.lit(None).cast("long").alias("qty"), F.lit(False).alias("is_imputed"))
    )
    write_parquet(dense.unionByName(future), f"{out}/inference", overwrite=True)
    write_parquet(W.yoy_scaling_factor(dense), f"{out}/weekly_baseline", overwrite=True)
    return dense


BUILD_DATASET_SQL = DENSE_WEEKLY_SQL


def _yoy_sql(measure_select: str) -> str:
    """DuckDB statement of the year-over-year ratio from its plain definition."""
    return f"""
WITH d AS ({measure_select}),
l AS (SELECT *, lag(qty, 52) OVER (PARTITION BY item_id ORDER BY week_start) AS ly FROM d),
p AS (
  SELECT t.item_id, t.week_start,
    SUM(CASE WHEN s.ly IS NOT NULL THEN round(1.0 / greatest(1, ceil((t.week_start - s.week_start) / 30.0)), 2) * s.qty END) AS num,
    SUM(CASE WHEN s.ly IS NOT NULL THEN round(1.0 / greatest(1, ceil((t.week_start - s.week_start) / 30.0)), 2) * s.ly END) AS den
  FROM l t JOIN l s ON s.item_id = t.item_id AND s.week_start BETWEEN t.week_start - 364 AND t.week_start
  GROUP BY 1, 2)
SELECT l.*, p.num, p.den FROM l JOIN p USING (item_id, week_start)
"""


YOY_SQL = _yoy_sql(f"SELECT item_id, week_start, qty FROM ({DENSE_WEEKLY_SQL})")


def _cap_sql(cap: str) -> str:
    return f"CASE WHEN ly IS NULL THEN NULL WHEN den = 0 THEN {cap} ELSE least(num / den, {cap}) END"


YOY_SCALING_FACTOR_SQL = f"""
WITH r AS ({YOY_SQL}),
f AS (
  SELECT item_id, week_start, qty, ly AS qty_lag52,
    CASE WHEN ly IS NULL OR den = 0 THEN NULL ELSE num / den END AS ratio,
    {_cap_sql('1.5')} AS ratio_cap_1_5, {_cap_sql('2.0')} AS ratio_cap_2,
    {_cap_sql('2.5')} AS ratio_cap_2_5, {_cap_sql('3.0')} AS ratio_cap_3, {_cap_sql('2.5')} AS factor
  FROM r)
SELECT *, lag(factor, 4) OVER w AS factor_lag4, lag(factor, 8) OVER w AS factor_lag8,
       lag(factor, 12) OVER w AS factor_lag12
FROM f WINDOW w AS (PARTITION BY item_id ORDER BY week_start)
"""


def yoy_scaling_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted year-over-year factors of the dense weekly series."""
    return W.yoy_scaling_factor(dense_weekly(spark, data_dir))


def _weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly tickets of active or cancelled bookings (booked demand)."""
    from demandkit.operators.bookings import with_status
    from demandkit.functions.dates import day_range, week_start

    bookings, statuses = load(spark, data_dir, "bookings", "statuses")
    lo, hi = S.whole_week_bounds(EXPERIMENT_START, EXPERIMENT_END)
    b = bookings.select("booking_id", "item_id", "service_ts", "qty", "status_id").where(
        day_range("service_ts", lo, hi))
    b = with_status(b, statuses, "active", "cancelled")
    return b.groupBy("item_id", week_start("service_ts").alias("week_start")).agg(F.sum("qty").alias("demand"))


def yoy_scaling_factor_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year factors for active tickets and for all booked tickets."""
    dense = dense_weekly(spark, data_dir)
    demand = _weekly_demand(spark, data_dir)
    both = dense.join(demand, ["item_id", "week_start"], "left").withColumn(
        "demand", F.coalesce(F.col("demand"), F.lit(0)))
    return W.yoy_scaling_factor_multi(both, measures=("qty", "demand"))


YOY_SCALING_FACTOR_MULTI_SQL = f"""
WITH d AS ({DENSE_WEEKLY_SQL}),
m AS (SELECT item_id, CAST(date_trunc('week', service_ts) AS DATE) AS week_start, SUM(qty) AS demand
      FROM (SELECT DISTINCT * FROM bookings WHERE status_id IN
            (SELECT status_id FROM statuses WHERE status_name IN ('active', 'cancelled')))
      WHERE service_ts >= TIMESTAMP '2022-12-26' AND service_ts < TIMESTAMP '2026-06-08' GROUP BY 1, 2),
x AS (SELECT d.item_id, d.week_start, d.qty, COALESCE(m.demand, 0) AS demand FROM d LEFT JOIN m USING (item_id, week_start)),
l AS (SELECT *, lag(qty, 52) OVER w AS ly, lag(demand, 52) OVER w AS lyd FROM x
      WINDOW w AS (PARTITION BY item_id ORDER BY week_start)),
p AS (
  SELECT t.item_id, t.week_start, any_value(t.ly) AS ly,
    SUM(CASE WHEN s.ly IS NOT NULL THEN round(1.0 / greatest(1, ceil((t.week_start - s.week_start) / 30.0)), 2) * s.qty END) AS num,
    SUM(CASE WHEN s.ly IS NOT NULL THEN round(1.0 / greatest(1, ceil((t.week_start - s.week_start) / 30.0)), 2) * s.ly END) AS den,
    SUM(CASE WHEN s.ly IS NOT NULL THEN round(1.0 / greatest(1, ceil((t.week_start - s.week_start) / 30.0)), 2) * s.demand END) AS numd,
    SUM(CASE WHEN s.ly IS NOT NULL THEN round(1.0 / greatest(1, ceil((t.week_start - s.week_start) / 30.0)), 2) * s.lyd END) AS dend
  FROM l t JOIN l s ON s.item_id = t.item_id AND s.week_start BETWEEN t.week_start - 364 AND t.week_start
  GROUP BY 1, 2)
SELECT item_id, week_start,
  CASE WHEN ly IS NULL OR den = 0 THEN NULL ELSE num / den END AS ratio_qty,
  CASE WHEN ly IS NULL THEN NULL WHEN den = 0 THEN 2.5 ELSE least(num / den, 2.5) END AS factor_qty,
  CASE WHEN ly IS NULL OR dend = 0 THEN NULL ELSE numd / dend END AS ratio_demand,
  CASE WHEN ly IS NULL THEN NULL WHEN dend = 0 THEN 2.5 ELSE least(numd / dend, 2.5) END AS factor_demand
FROM p
"""


def growth_scaled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last year's weekly tickets times the factor known 4, 8 or 12 weeks before."""
    return W.growth_scaled_forecast(yoy_scaling_factor(spark, data_dir))


GROWTH_SCALED_FORECAST_SQL = f"""
SELECT item_id, week_start, qty, qty_lag52 * factor_lag4 AS forecast_h4, qty_lag52 * factor_lag8 AS forecast_h8,
       qty_lag52 * factor_lag12 AS forecast_h12
FROM ({YOY_SCALING_FACTOR_SQL})
"""


def weekly_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item WAPE and bias of the growth-scaled baseline four weeks ahead."""
    fc = growth_scaled_forecast(spark, data_dir).where(F.col("forecast_h4").isNotNull())
    return M.series_metrics(fc, ["item_id"], "qty", "forecast_h4", count_col="n_weeks")


WEEKLY_BASELINE_ACCURACY_SQL = f"""
SELECT item_id, COUNT(*) AS n_weeks, SUM(abs(forecast_h4 - qty)) AS abs_error, SUM(qty) AS actual_total,
       SUM(abs(forecast_h4 - qty)) / NULLIF(SUM(qty), 0) AS wape, SUM(forecast_h4 - qty) / NULLIF(SUM(qty), 0) AS bias
FROM ({GROWTH_SCALED_FORECAST_SQL}) WHERE forecast_h4 IS NOT NULL GROUP BY 1
"""


def growth_forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str, horizons=(4, 8, 12)) -> DataFrame:
    """Per item and horizon, WAPE and bias of the growth-scaled weekly baseline.

    Compares the three factor lags on the weeks each can forecast, to choose
    how far ahead the baseline stays usable. Horizons are unpivoted into one
    long table so all are scored in the same aggregate.
    """
    fc = growth_scaled_forecast(spark, data_dir)
    long = fc.select("item_id", "week_start", "qty", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"forecast_h{h}").alias("forecast")) for h in horizons
    ])).alias("_h")).select("item_id", "week_start", "qty", "_h.*").where(F.col("forecast").isNotNull())
    return M.series_metrics(long, ["item_id", "horizon"], "qty", "forecast", count_col="n_weeks")


GROWTH_FORECAST_ACCURACY_BY_HORIZON_SQL = f"""
WITH f AS ({GROWTH_SCALED_FORECAST_SQL}),
l AS (SELECT item_id, 4 AS horizon, qty, forecast_h4 AS fc FROM f UNION ALL
      SELECT item_id, 8, qty, forecast_h8 FROM f UNION ALL SELECT item_id, 12, qty, forecast_h12 FROM f)
SELECT item_id, horizon, COUNT(*) AS n_weeks, SUM(abs(fc - qty)) AS abs_error, SUM(qty) AS actual_total,
       SUM(abs(fc - qty)) / NULLIF(SUM(qty), 0) AS wape, SUM(fc - qty) / NULLIF(SUM(qty), 0) AS bias
FROM l WHERE fc IS NOT NULL GROUP BY 1, 2
"""
