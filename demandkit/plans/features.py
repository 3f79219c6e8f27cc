"""Feature and transform jobs on the daily demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import features as X
from demandkit.operators import transforms as R
from demandkit.plans.common import DAILY_SALES_SQL, DENSE_DAILY_SQL, daily, dense_daily

KEYS = ["item_id"]
DATE = "service_date"
TRAIN_END = "2026-01-01"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.calendar_features(daily(spark, data_dir), DATE).drop("qty")


CALENDAR_FEATURES_SQL = f"""
SELECT item_id, service_date, CAST(weekofyear(service_date) AS INTEGER) AS iso_week,
       CAST(isoyear(service_date) AS INTEGER) AS iso_year, CAST(month(service_date) AS INTEGER) AS month,
       CAST(year(service_date) AS INTEGER) AS year, CAST(quarter(service_date) AS INTEGER) AS quarter,
       CAST(floor((month(service_date) % 12) / 3) AS INTEGER) AS season
FROM ({DAILY_SALES_SQL})
"""


def quarter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.quarter_flags(daily(spark, data_dir), DATE).drop("qty")


QUARTER_FLAGS_SQL = f"""
SELECT item_id, service_date, CAST(quarter(service_date) AS INTEGER) AS quarter,
       service_date = CAST(date_trunc('quarter', service_date) AS DATE) AS is_quarter_start,
       quarter(service_date + 1) <> quarter(service_date) AS is_quarter_end,
       strftime(service_date, '%b') AS month_name
FROM ({DAILY_SALES_SQL})
"""


def date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.date_flags(daily(spark, data_dir), DATE).drop("qty")


DATE_FLAGS_SQL = f"""
SELECT item_id, service_date,
  CAST(dayofyear(service_date) + CASE WHEN month(service_date) >= 3 AND NOT
       ((year(service_date) % 4 = 0 AND year(service_date) % 100 <> 0) OR year(service_date) % 400 = 0) THEN 1 ELSE 0 END
       AS INTEGER) AS day_of_year,
  CAST(isodow(service_date) - 1 AS INTEGER) AS day_of_week, CAST(day(service_date) AS INTEGER) AS day_of_month,
  CAST(ceil((day(service_date) + isodow(CAST(date_trunc('month', service_date) AS DATE)) - 1) / 7.0) AS INTEGER) AS week_of_month,
  CAST(weekofyear(service_date) AS INTEGER) AS iso_week, CAST(month(service_date) AS INTEGER) AS month,
  CAST(floor((month(service_date) % 12) / 3) + 1 AS INTEGER) AS season, isodow(service_date) >= 6 AS is_weekend
FROM ({DAILY_SALES_SQL})
"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.lag_features(dense_daily(spark, data_dir), KEYS, DATE)


LAG_FEATURES_SQL = f"""
SELECT d.item_id, d.service_date, d.qty,
""" + ",\n".join(
    f"  (SELECT p.qty FROM ({DENSE_DAILY_SQL}) p WHERE p.item_id = d.item_id AND p.service_date = d.service_date - {k}) AS lag_{k}"
    for k in X.LAGS) + f"\nFROM ({DENSE_DAILY_SQL}) d"


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.rolling_means(dense_daily(spark, data_dir), KEYS, DATE).drop("qty", "is_imputed")


ROLLING_MEAN_SQL = f"""
WITH d AS ({DENSE_DAILY_SQL})
SELECT item_id, service_date,
  AVG(qty) OVER (PARTITION BY item_id ORDER BY service_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS mean_90,
  AVG(qty) OVER (PARTITION BY item_id ORDER BY service_date ROWS BETWEEN 179 PRECEDING AND CURRENT ROW) AS mean_180,
  AVG(qty) OVER (PARTITION BY item_id ORDER BY service_date ROWS BETWEEN 269 PRECEDING AND CURRENT ROW) AS mean_270
FROM d
"""


def rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.rolling_range(dense_daily(spark, data_dir), KEYS, DATE).select(*KEYS, DATE, "range_270")


ROLLING_RANGE_SQL = f"""
WITH d AS ({DENSE_DAILY_SQL})
SELECT item_id, service_date,
  MAX(qty) OVER w - MIN(qty) OVER w AS range_270
FROM d WINDOW w AS (PARTITION BY item_id ORDER BY service_date ROWS BETWEEN 269 PRECEDING AND CURRENT ROW)
"""


def encode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.encode_series(dense_daily(spark, data_dir))


ENCODE_SERIES_SQL = f"""
SELECT item_id, CAST(row_number() OVER (ORDER BY CAST(item_id AS VARCHAR)) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT item_id FROM ({DENSE_DAILY_SQL}))
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared model's training table for every item-day with a full year of history."""
    from demandkit.session import checkpointed

    return X.assemble_features(checkpointed(dense_daily(spark, data_dir)))


def _shifted(agg: str, col: str, w: int) -> str:
    return (f"{agg}({col}) OVER (PARTITION BY item_id ORDER BY service_date "
            f"ROWS BETWEEN {90 + w - 1} PRECEDING AND 90 PRECEDING)")


ASSEMBLE_FEATURES_SQL = f"""
WITH d AS ({DENSE_DAILY_SQL}),
l AS (SELECT d.*, {", ".join(f"lag(qty, {k}) OVER w AS lag_{k}" for k in X.LAGS)},
        {_shifted('AVG', 'qty', 90)} AS mean_90, {_shifted('AVG', 'qty', 180)} AS mean_180,
        {_shifted('AVG', 'qty', 270)} AS mean_270,
        {_shifted('MAX', 'qty', 270)} - {_shifted('MIN', 'qty', 270)} AS range_270,
        MIN(service_date) OVER (PARTITION BY item_id) AS first_day
      FROM d WINDOW w AS (PARTITION BY item_id ORDER BY service_date)),
f AS (SELECT * FROM ({DATE_FLAGS_SQL.replace(DAILY_SALES_SQL, DENSE_DAILY_SQL)})),
c AS ({ENCODE_SERIES_SQL})
SELECT l.item_id, l.service_date, l.qty, {", ".join(f"l.lag_{k}" for k in X.LAGS)},
       l.mean_90, l.mean_180, l.mean_270, l.range_270,
       {", ".join(f"f.{c}" for c in X.DATE_FLAGS)}, c.code
FROM l JOIN f USING (item_id, service_date) JOIN c USING (item_id)
WHERE l.service_date - l.first_day >= 365
"""


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.log_transform(dense_daily(spark, data_dir), "qty").select(*KEYS, DATE, "qty", "z")


LOG_TRANSFORM_SQL = f"SELECT item_id, service_date, qty, log10(1 + qty) AS z FROM ({DENSE_DAILY_SQL})"


def standardize(spark: SparkSession, data_dir: str, train_end=TRAIN_END) -> DataFrame:
    """Per-item standardisation with parameters from rows before ``train_end``."""
    dense = dense_daily(spark, data_dir)
    params = R.fit_standardize(dense.where(F.col(DATE) < F.lit(train_end).cast("date")), KEYS, "qty")
    return R.standardize(dense, params, KEYS, "qty").select(*KEYS, DATE, "qty", "mean", "scale", "z")


STANDARDIZE_SQL = f"""
WITH d AS ({DENSE_DAILY_SQL}),
p AS (SELECT item_id, AVG(qty) AS mean, CASE WHEN stddev_pop(qty) = 0 THEN 1.0 ELSE stddev_pop(qty) END AS scale
      FROM d WHERE service_date < DATE '2026-01-01' GROUP BY 1)
SELECT d.item_id, d.service_date, d.qty, p.mean, p.scale, (d.qty - p.mean) / p.scale AS z
FROM d LEFT JOIN p USING (item_id)
"""


def detrend_linear(spark: SparkSession, data_dir: str, train_end=TRAIN_END) -> DataFrame:
    """Per-item least-squares line on days since 1970 (fitted before ``train_end``) subtracted."""
    dense = dense_daily(spark, data_dir).withColumn("_t", F.unix_date(DATE))
    params = R.fit_linear_trend(dense.where(F.col(DATE) < F.lit(train_end).cast("date")), KEYS, "qty", "_t")
    j = dense.join(params, KEYS, "left")
    return j.select(*KEYS, DATE, "qty", "slope", "intercept",
                    (F.col("qty") - (F.col("slope") * F.col("_t") + F.col("intercept"))).alias("residual"))


DETREND_LINEAR_SQL = f"""
WITH d AS (SELECT *, CAST(service_date - DATE '1970-01-01' AS DOUBLE) AS t FROM ({DENSE_DAILY_SQL})),
p AS (SELECT item_id, CASE WHEN COUNT(DISTINCT t) = 1 THEN 0.0 ELSE regr_slope(qty, t) END AS slope,
             CASE WHEN COUNT(DISTINCT t) = 1 THEN AVG(qty) ELSE regr_intercept(qty, t) END AS intercept
      FROM d WHERE service_date < DATE '2026-01-01' GROUP BY 1)
SELECT d.item_id, d.service_date, d.qty, p.slope, p.intercept, d.qty - (p.slope * d.t + p.intercept) AS residual
FROM d LEFT JOIN p USING (item_id)
"""


def detrend_log(spark: SparkSession, data_dir: str, train_end=TRAIN_END) -> DataFrame:
    """Per-item fitted ``a * ln(1 + t - t0) + b`` (t in seconds) subtracted from the target."""
    dense = dense_daily(spark, data_dir).withColumn("_t", R.epoch_seconds(DATE))
    params = R.fit_log_trend(dense.where(F.col(DATE) < F.lit(train_end).cast("date")), KEYS, "qty", "_t")
    j = dense.join(params, KEYS, "left")
    return j.select(*KEYS, DATE, "qty", "a", "b", (F.col("qty") - R.log_trend("_t")).alias("residual"))


DETREND_LOG_SQL = f"""
WITH d AS (SELECT *, CAST(epoch(CAST(service_date AS TIMESTAMP)) AS BIGINT) AS t FROM ({DENSE_DAILY_SQL})),
t0 AS (SELECT item_id, MIN(t) AS t0 FROM d WHERE service_date < DATE '2026-01-01' GROUP BY 1),
x AS (SELECT d.*, t0.t0, ln(1 + d.t - t0.t0) AS x FROM d JOIN t0 USING (item_id)),
p AS (SELECT item_id, any_value(t0) AS t0,
             CASE WHEN COUNT(DISTINCT x) = 1 THEN 0.0 ELSE regr_slope(qty, x) END AS a,
             CASE WHEN COUNT(DISTINCT x) = 1 THEN AVG(qty) ELSE regr_intercept(qty, x) END AS b
      FROM x WHERE service_date < DATE '2026-01-01' GROUP BY 1)
SELECT d.item_id, d.service_date, d.qty, p.a, p.b,
       CASE WHEN d.t >= p.t0 THEN d.qty - (p.a * ln(1 + d.t - p.t0) + p.b) END AS residual
FROM d LEFT JOIN p USING (item_id)
"""
