"""Streaming jobs run to completion over the files present now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.plans.common import load
from demandkit.session import new_run_dir
from demandkit.sources.tables import Catalog, Source
from demandkit.streaming import booking_state, daily_sales, page_views


def _source(data_dir: Source, table: str) -> Source:
    if isinstance(data_dir, Catalog):
        return data_dir
    # The stream watches the table's files; a folder of Parquet files or a
    # single file both match this pattern.
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def stream_booking_state(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Current state of every booking, upserted from the change-log stream."""
    run = run_dir or new_run_dir(spark, "stream_booking_state")
    return booking_state.run_booking_state(spark, _source(data_dir, "booking_changes"), f"{run}/table",
                                           f"{run}/checkpoint")


STREAM_BOOKING_STATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM booking_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) AS rn FROM e)
SELECT booking_id, option_id, service_ts, status, qty, price, cancelled_ts, is_fraud, change_seq AS last_change_seq
FROM r WHERE rn = 1 AND operation <> 'd'
"""


def stream_page_view_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Page views per tour and day from the page-view stream, each view once."""
    run = run_dir or new_run_dir(spark, "stream_page_view_counts")
    return page_views.run_page_view_counts(spark, _source(data_dir, "page_views"), f"{run}/table",
                                           f"{run}/checkpoint")


STREAM_PAGE_VIEW_COUNTS_SQL = """
SELECT item_id, CAST(view_ts AS DATE) AS view_date, COUNT(DISTINCT view_id) AS views
FROM page_views WHERE item_id IS NOT NULL GROUP BY 1, 2
"""


def stream_daily_sales(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Daily bookings and tickets per tour, kept current from the change-log stream."""
    run = run_dir or new_run_dir(spark, "stream_daily_sales")
    (options,) = load(spark, data_dir, "tour_options")
    return daily_sales.run_daily_sales(spark, _source(data_dir, "booking_changes"), options, f"{run}/table", f"{run}/checkpoint")


STREAM_DAILY_SALES_SQL = f"""
SELECT o.item_id, CAST(b.service_ts AS DATE) AS service_date, COUNT(*) AS bookings, SUM(COALESCE(b.qty, 0)) AS qty
FROM ({STREAM_BOOKING_STATE_SQL}) b LEFT JOIN tour_options o ON o.option_id = b.option_id
WHERE b.status = 'active' GROUP BY 1, 2
"""
