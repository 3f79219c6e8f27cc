"""Daily demand series kept current from the booking change log.

A micro-batch knows the new version of each booking it changed, and the state
table the version before. Taking the old version out of its day and adding
the new one to its own moves, cancels and deletes bookings without reading
any other. The series is the sum of these steps, kept per option; tours are
looked up when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.sources.tables import Source
from demandkit.streaming import batches
from demandkit.streaming.booking_state import compact, latest_versions, run_to_end, start_booking_state

TABLE = "series"
SCHEMA = "option_id long, service_date date, bookings long, qty long"


def _counted(versions: DataFrame, sign: int) -> DataFrame:
    """What each active booking adds to its day (or takes from it)."""
    return versions.where("operation != 'd' AND status = 'active'").select(
        "option_id", F.to_date("service_ts").alias("service_date"), F.lit(sign).cast("long").alias("bookings"),
        (F.coalesce("qty", F.lit(0)) * sign).alias("qty"))


def _summed(steps: DataFrame) -> DataFrame:
    return steps.groupBy("option_id", "service_date").agg(F.sum("bookings").alias("bookings"), F.sum("qty").alias("qty"))


def _write_steps(changed: DataFrame, batch_id: int, table_dir: str) -> None:
    ids = changed.select("booking_id")
    before = latest_versions(changed.sparkSession, table_dir, before=batch_id).join(ids, "booking_id", "left_semi")
    steps = _summed(_counted(before, -1).union(_counted(changed, 1))).where("bookings != 0 OR qty != 0")
    batches.write_changes(steps, table_dir, TABLE, batch_id)


def _series(spark: SparkSession, table_dir: str) -> DataFrame:
    return _summed(batches.read_rows(spark, table_dir, TABLE, SCHEMA)).where("bookings != 0")


def _other_tables(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    return {TABLE: _series(spark, table_dir)}


def daily_series(spark: SparkSession, table_dir: str, tour_options: DataFrame) -> DataFrame:
    """Counted bookings and tickets per tour and service date; unknown options share the NULL tour."""
    items = tour_options.select("option_id", "item_id")
    return _series(spark, table_dir).join(items, "option_id", "left").groupBy("item_id", "service_date").agg(
        F.sum("bookings").alias("bookings"), F.sum("qty").alias("qty"))


def run_daily_sales(spark: SparkSession, source: Source, tour_options: DataFrame, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every change available under ``source`` and return the series."""
    run_to_end(start_booking_state(spark, source, table_dir, checkpoint_dir, True, max_files_per_trigger,
                                   after_upsert=_write_steps, others=_other_tables))
    compact(spark, table_dir, _other_tables)
    return daily_series(spark, table_dir, tour_options)
