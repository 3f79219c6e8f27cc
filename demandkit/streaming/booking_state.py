"""Current state of every booking, upserted from the change log read as a stream.

The stream keeps, per booking, the event with the highest log position
(``max_by`` over ``change_seq``) in Spark's checkpointed state store, so
redelivered events, arrival order and batch boundaries cannot change the
result. Each micro-batch upserts the bookings it changed into the state
table. Every few batches, and at the end of a run, the table is written anew
with one row per booking, so reads don't grow with the number of batches.

The table and the stream's checkpoint belong together: start both anew, or
neither.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.sources.tables import Source, stream_table
from demandkit.streaming import batches

STATE_COLS = ["option_id", "service_ts", "status", "qty", "price", "cancelled_ts", "is_fraud", "operation"]
SCHEMA = (
    "booking_id long, option_id long, service_ts timestamp_ntz, status string, qty long, price decimal(18,2), "
    "cancelled_ts timestamp_ntz, is_fraud boolean, operation string, last_change_seq long"
)
TABLE = "bookings"
COPY_EVERY = 20

#: Called in each micro-batch after the upsert, with the changed bookings, the batch's number and the table's folder.
AfterUpsert = Callable[[DataFrame, int, str], None]
#: Further tables kept by a job, by name, as they are now.
OtherTables = Callable[[SparkSession, str], dict[str, DataFrame]]


def _latest(df: DataFrame, seq: str) -> DataFrame:
    version = F.struct(*STATE_COLS, F.col(seq).alias("last_change_seq"))
    return df.groupBy("booking_id").agg(F.max_by(version, F.col(seq)).alias("_v")).select("booking_id", "_v.*")


def latest_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The latest event of every booking so far, or before a micro-batch; deleted bookings may be among them."""
    return _latest(batches.read_rows(spark, table_dir, TABLE, SCHEMA, before), "last_change_seq")


def compact(spark: SparkSession, table_dir: str, others: OtherTables | None = None) -> None:
    """Write the table anew with one row per booking that is not deleted; nothing to do if no batch came since."""
    last = batches.last_change(spark, table_dir, TABLE)
    if last <= batches.last_copy(spark, table_dir):
        return
    tables = {TABLE: latest_versions(spark, table_dir).where("operation != 'd'")}
    batches.write_copies(spark, table_dir, tables | (others(spark, table_dir) if others else {}), last)


def start_booking_state(spark: SparkSession, source: Source, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        after_upsert: AfterUpsert | None = None, others: OtherTables | None = None):
    """Start the upsert stream from the change log's files (a path or a catalog) into ``table_dir``."""
    events = stream_table(spark, source, "booking_changes", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id <= batches.last_copy(session, table_dir):
            return  # a replayed batch that the table includes already
        batches.write_changes(batch, table_dir, TABLE, batch_id)
        if after_upsert:
            after_upsert(batches.read_changes(session, table_dir, TABLE, SCHEMA, batch_id), batch_id, table_dir)
        if (batch_id + 1) % COPY_EVERY == 0:
            compact(session, table_dir, others)

    writer = (_latest(events, "change_seq").writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of each booking, deleted bookings removed."""
    return latest_versions(spark, table_dir).where("operation != 'd'").drop("operation")


def run_to_end(query) -> None:
    """Wait for a stream over the files present now, and raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_booking_state(spark: SparkSession, source: Source, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available under ``source`` and return the current state."""
    run_to_end(start_booking_state(spark, source, table_dir, checkpoint_dir, True, max_files_per_trigger))
    compact(spark, table_dir)
    return current_state(spark, table_dir)
