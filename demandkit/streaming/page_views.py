"""Page views per tour and day from the page-view stream, each view counted once.

Every micro-batch drops views without a tour, removes repeats within the
batch, and anti-joins against the views already recorded for the same days
(the recorded table is partitioned by month and each file sorted by day, so
little else is read). New views are appended. A replayed batch finds its views already
recorded and adds nothing; late views are never dropped because no
watermark is used, and the seen-set lives in the table instead of in
executor memory. Counts are a grouped count over the recorded views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.sources.tables import Source, stream_table
from demandkit.streaming.batches import read_if_written
from demandkit.streaming.booking_state import run_to_end

SCHEMA = "item_id long, view_id long, view_date date, view_month date"
#: Files that one month's new views are spread over in a micro-batch.
FILES_PER_MONTH = 16


def recorded_views(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_if_written(spark, f"{table_dir}/views", SCHEMA)


def start_page_view_counts(spark: SparkSession, source: Source, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    views = stream_table(spark, source, "page_views", max_files_per_trigger).where(F.col("item_id").isNotNull()).select(
        "item_id", "view_id", F.to_date("view_ts").alias("view_date"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Partition filter on the recorded table: only the batch's months (few, by the calendar) are read.
        days = [r["view_date"] for r in batch.select("view_date").distinct().collect()]
        if not days:
            return
        months = {d.replace(day=1) for d in days}
        seen = recorded_views(batch.sparkSession, table_dir).where(F.col("view_month").isin(months) & F.col("view_date").isin(days))
        fresh = batch.dropDuplicates(["view_id"]).join(seen.select("view_date", "view_id"), ["view_date", "view_id"], "left_anti")
        spread = fresh.withColumn("view_month", F.trunc("view_date", "month")).repartition(
            "view_month", F.pmod(F.hash("view_id"), F.lit(FILES_PER_MONTH)))
        spread.sortWithinPartitions("view_month", "view_date").write.mode("append").partitionBy("view_month").parquet(f"{table_dir}/views")

    writer = (views.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def view_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct views per tour and day from the recorded views."""
    return recorded_views(spark, table_dir).groupBy("item_id", "view_date").agg(F.count_distinct("view_id").alias("views"))


def run_page_view_counts(spark: SparkSession, source: Source, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_page_view_counts(spark, source, table_dir, checkpoint_dir, True, max_files_per_trigger))
    return view_counts(spark, table_dir)
