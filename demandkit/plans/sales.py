"""Jobs over booking facts: extracts, validation and the demand series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import ts_lit
from demandkit.operators import bookings as B
from demandkit.operators import sales as S
from demandkit.plans.common import (
    ACTIVE_BOOKINGS_SQL,
    DAILY_SALES_SQL,
    EXPERIMENT_END,
    EXPERIMENT_START,
    EXTRACTION_DAY,
    active_sales,
    daily,
    load,
)
from demandkit.session import checkpointed, new_run_dir
from demandkit.sources import sinks
from demandkit.sources.tables import read_table


def read_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw booking table under its declared schema, every stored row."""
    return read_table(spark, data_dir, "bookings")


READ_DATASET_SQL = "SELECT * FROM bookings"


def sales_extract(spark: SparkSession, data_dir: str, start="2024-01-01", end="2025-01-01") -> DataFrame:
    """Active bookings served in ``[start, end)`` with times split into parts."""
    bookings, statuses = load(spark, data_dir, "bookings", "statuses")
    return B.sales_extract(bookings, statuses, start, end)


SALES_EXTRACT_SQL = f"""
SELECT booking_id, item_id, option_id, service_ts, CAST(service_ts AS DATE) AS service_date,
       strftime(service_ts, '%H:%M:%S') AS service_time, booked_ts, CAST(booked_ts AS DATE) AS booked_date,
       strftime(booked_ts, '%H:%M:%S') AS booked_time, qty
FROM ({ACTIVE_BOOKINGS_SQL})
WHERE CAST(service_ts AS DATE) >= DATE '2024-01-01' AND CAST(service_ts AS DATE) < DATE '2025-01-01'
"""


def booked_before_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings made strictly before their service time."""
    (bookings,) = load(spark, data_dir, "bookings")
    return B.booked_before_service(bookings)


BOOKED_BEFORE_SERVICE_SQL = "SELECT DISTINCT * FROM bookings WHERE booked_ts < service_ts"


def whole_weeks(spark: SparkSession, data_dir: str, start=EXPERIMENT_START, end=EXPERIMENT_END,
                as_of=EXTRACTION_DAY) -> DataFrame:
    """The daily series restricted to the range widened to whole weeks."""
    lo, hi = S.whole_week_bounds(start, end, as_of)
    return daily(spark, data_dir, lo, hi)


WHOLE_WEEKS_SQL = (
    f"SELECT * FROM ({DAILY_SALES_SQL}) WHERE service_date >= DATE '2022-12-26' AND service_date < DATE '2026-06-08'"
)


def option_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.option_daily_sales(active_sales(spark, data_dir))


OPTION_DAILY_SALES_SQL = (
    "SELECT item_id, option_id, CAST(service_ts AS DATE) AS service_date, SUM(qty) AS qty "
    f"FROM ({ACTIVE_BOOKINGS_SQL}) GROUP BY 1, 2, 3"
)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily(spark, data_dir)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekly_sales(active_sales(spark, data_dir))


WEEKLY_SALES_SQL = (
    "SELECT item_id, CAST(date_trunc('week', service_ts) AS DATE) AS week_start, SUM(qty) AS qty "
    f"FROM ({ACTIVE_BOOKINGS_SQL}) GROUP BY 1, 2"
)


def daily_booking_counts(spark: SparkSession, data_dir: str, start="2023-01-01", end="2026-05-01") -> DataFrame:
    (bookings,) = load(spark, data_dir, "bookings")
    return S.daily_booking_counts(bookings, start, end)


DAILY_BOOKING_COUNTS_SQL = """
SELECT item_id, CAST(service_ts AS DATE) AS service_date, COUNT(DISTINCT booking_id) AS bookings
FROM bookings
WHERE status_id = 1 AND CAST(service_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2026-05-01'
GROUP BY 1, 2
"""


def sales_by_booking_date(spark: SparkSession, data_dir: str, since="2025-01-01") -> DataFrame:
    return S.sales_by_booking_date(active_sales(spark, data_dir, where=F.col("booked_ts") >= ts_lit(since)))


SALES_BY_BOOKING_DATE_SQL = (
    "SELECT item_id, CAST(booked_ts AS DATE) AS booked_date, SUM(qty) AS qty "
    f"FROM ({ACTIVE_BOOKINGS_SQL}) WHERE booked_ts >= TIMESTAMP '2025-01-01' GROUP BY 1, 2"
)


def series_slice(spark: SparkSession, data_dir: str, ids=(10001, 10002), start="2025-01-01",
                 end="2025-04-01") -> DataFrame:
    """Daily rows of chosen items in a date range, in item and date order."""
    return S.series_slice(daily(spark, data_dir, start, end, where=F.col("item_id").isin(*ids)), list(ids), start, end)


SERIES_SLICE_SQL = (
    f"SELECT * FROM ({DAILY_SALES_SQL}) WHERE item_id IN (10001, 10002) "
    "AND service_date >= DATE '2025-01-01' AND service_date < DATE '2025-04-01' ORDER BY item_id, service_date"
)


def validate_bookings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every booking; write valid ones, quarantine the rest, report duplicate ids.

    Writes ``valid``, ``quarantine`` (with the reason) and ``duplicates``
    (ids stored more than once, with their copy count) under ``out_dir`` and
    returns the per-booking verdicts read back from those tables.
    """
    bookings, statuses = load(spark, data_dir, "bookings", "statuses")
    out = out_dir or new_run_dir(spark, "validate_bookings")
    checked = checkpointed(B.validate_bookings(bookings, statuses))
    sinks.write_parquet(checked.where("is_valid").drop("reason", "is_valid"), f"{out}/valid", overwrite=True)
    sinks.write_parquet(checked.where("NOT is_valid").drop("is_valid"), f"{out}/quarantine", overwrite=True)
    sinks.write_parquet(B.duplicate_booking_ids(bookings), f"{out}/duplicates", overwrite=True)
    keys = ["booking_id", "item_id", "status_id"]
    valid = spark.read.parquet(f"{out}/valid").select(*keys, F.lit(True).alias("is_valid"), F.lit(None).cast("string").alias("reason"))
    return valid.union(spark.read.parquet(f"{out}/quarantine").select(*keys, F.lit(False), "reason"))


VALIDATE_BOOKINGS_SQL = """
SELECT b.booking_id, b.item_id, b.status_id,
       CASE WHEN s.status_id IS NULL OR b.qty IS NULL OR b.booked_ts >= b.service_ts THEN false ELSE true END AS is_valid,
       CASE WHEN s.status_id IS NULL THEN 'unknown_status' WHEN b.qty IS NULL THEN 'null_qty'
            WHEN b.booked_ts >= b.service_ts THEN 'booked_after_service' END AS reason
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN statuses s ON b.status_id = s.status_id
"""


def write_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the daily active series as Parquet and return it read back."""
    path = (out_dir or new_run_dir(spark, "write_parquet")) + "/daily_sales"
    sinks.write_parquet(daily(spark, data_dir), path, overwrite=overwrite)
    return spark.read.parquet(path)


def export_csv(spark: SparkSession, data_dir: str, item_id: int = 10001, start="2025-01-01", end="2026-01-01",
               out_dir: str | None = None) -> DataFrame:
    """Export one item's daily series as CSV (header, no index) and read it back."""
    from pyspark.sql import types as T

    path = (out_dir or new_run_dir(spark, "export_csv")) + "/series"
    rows = daily(spark, data_dir, start, end, where=F.col("item_id") == item_id).orderBy("service_date")
    sinks.export_csv(rows, path)
    schema = T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("service_date", T.DateType()),
        T.StructField("qty", T.LongType()),
    ])
    return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


EXPORT_CSV_SQL = (
    f"SELECT * FROM ({DAILY_SALES_SQL}) WHERE item_id = 10001 "
    "AND service_date >= DATE '2025-01-01' AND service_date < DATE '2026-01-01'"
)
