"""Scoring jobs: the archived forecast and a naive model against booked sales.

The scored rows are those of ``align_forecasts``: a run's item-days with
booked sales, the archive's forecast and actual, and the same-weekday
forecast from a year earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import metrics as M
from demandkit.plans.archive import ALIGN_FORECASTS_SQL, aligned

ACTUAL, FORECAST = "actual_sales", "forecast_archive"


def null_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many aligned rows miss an actual or a forecast, and how many remain."""
    return M.null_pair_report(aligned(spark, data_dir), ACTUAL, FORECAST)


NULL_PAIR_REPORT_SQL = f"""
SELECT COUNT(*) AS input_rows, COUNT(*) FILTER (WHERE actual_sales IS NULL) AS missing_actual,
       COUNT(*) FILTER (WHERE forecast_archive IS NULL) AS missing_forecast,
       COUNT(*) FILTER (WHERE actual_sales IS NULL) / NULLIF(COUNT(*), 0)::DOUBLE AS missing_actual_share,
       COUNT(*) FILTER (WHERE forecast_archive IS NULL) / NULLIF(COUNT(*), 0)::DOUBLE AS missing_forecast_share,
       COUNT(*) FILTER (WHERE actual_sales IS NOT NULL AND forecast_archive IS NOT NULL) AS kept_rows
FROM ({ALIGN_FORECASTS_SQL})
"""

_KEPT = f"SELECT * FROM ({ALIGN_FORECASTS_SQL}) WHERE actual_sales IS NOT NULL AND forecast_archive IS NOT NULL"


def micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled WAPE and bias of the archived forecast."""
    return M.micro_metrics(aligned(spark, data_dir), ACTUAL, FORECAST)


MICRO_METRICS_SQL = f"""
SELECT COUNT(*) AS n_rows,
       round_even(round(SUM(abs(forecast_archive - actual_sales)) / NULLIF(SUM(actual_sales), 0), 10), 2) AS wape,
       round_even(round(SUM(forecast_archive - actual_sales) / NULLIF(SUM(actual_sales), 0), 10), 2) AS bias
FROM ({_KEPT})
"""


def series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item absolute error, actual total, WAPE and bias of the archived forecast."""
    return M.series_metrics(aligned(spark, data_dir), ["item_id"], ACTUAL, FORECAST)


SERIES_METRICS_SQL = f"""
SELECT item_id, COUNT(*) AS n_rows, SUM(abs(forecast_archive - actual_sales)) AS abs_error,
       SUM(actual_sales) AS actual_total,
       SUM(abs(forecast_archive - actual_sales)) / NULLIF(SUM(actual_sales), 0) AS wape,
       SUM(forecast_archive - actual_sales) / NULLIF(SUM(actual_sales), 0) AS bias
FROM ({_KEPT}) GROUP BY 1
"""


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-item WAPE and bias, each rounded before averaging."""
    return M.macro_metrics(series_metrics(spark, data_dir))


MACRO_METRICS_SQL = f"""
SELECT COUNT(wape) AS n_series, COUNT(*) FILTER (WHERE wape IS NULL) AS n_null,
       AVG(round_even(round(wape, 10), 2)) AS wape, AVG(round_even(round(bias, 10), 2)) AS bias
FROM ({SERIES_METRICS_SQL})
"""


def metrics_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the archived forecast per calendar month."""
    return M.metrics_by_period(aligned(spark, data_dir), ["item_id"], "service_date", ACTUAL, FORECAST)


METRICS_BY_PERIOD_SQL = f"""
WITH p AS (SELECT CAST(month(service_date) AS INTEGER) AS month, item_id, SUM(abs(forecast_archive - actual_sales)) AS ae,
             SUM(actual_sales) AS act FROM ({_KEPT}) GROUP BY 1, 2)
SELECT month, SUM(ae) AS abs_error, SUM(act) AS actual_total, SUM(ae) / NULLIF(SUM(act), 0) AS wape_micro,
       AVG(ae / NULLIF(act, 0)) AS wape_macro, COUNT(*) AS n_series
FROM p GROUP BY 1
"""


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE of each forecast (model, archive) against each actual (sales, archive)."""
    return M.compare_forecasts(
        aligned(spark, data_dir), ["item_id"],
        {"model": "forecast_model", "archive": "forecast_archive"},
        {"sales": "actual_sales", "archive": "actual_archive"})


def _pair_sql(fname: str, fcol: str, aname: str, acol: str) -> str:
    return f"""
SELECT '{fname}' AS forecast_name, '{aname}' AS actual_name, COALESCE(SUM(n), 0) AS n_rows, SUM(ae) / NULLIF(SUM(act), 0) AS wape_micro,
       AVG(ae / NULLIF(act, 0)) AS wape_macro
FROM (SELECT item_id, COUNT(*) AS n, SUM(abs({fcol} - {acol})) AS ae, SUM({acol}) AS act
      FROM ({ALIGN_FORECASTS_SQL}) WHERE {fcol} IS NOT NULL AND {acol} IS NOT NULL GROUP BY 1)
"""


COMPARE_FORECASTS_SQL = " UNION ALL ".join(
    _pair_sql(f, fc, a, ac)
    for f, fc in (("model", "forecast_model"), ("archive", "forecast_archive"))
    for a, ac in (("sales", "actual_sales"), ("archive", "actual_archive")))
