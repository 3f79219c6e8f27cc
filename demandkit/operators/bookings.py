"""Booking facts: de-duplication, status filters, validation and extracts.

The booking table may deliver one booking several times as exact copies,
so every operator here counts a ``booking_id`` once. De-duplication is a
shuffle on ``booking_id`` (a near-unique key, so it cannot be skewed by a
hot tour); it runs after the status filter and after column pruning so only
the needed columns travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, day_range

ACTIVE = "active"
CANCELLED = "cancelled"


def distinct_bookings(bookings: DataFrame, key: str = "booking_id") -> DataFrame:
    """One row per booking; copies of a booking are identical, so any is kept."""
    return bookings.dropDuplicates([key])


def status_ids(statuses: DataFrame, *names: str) -> DataFrame:
    """Ids of the statuses whose name is exactly one of ``names``."""
    return statuses.where(F.col("status_name").isin(*names)).select("status_id")


def with_status(bookings: DataFrame, statuses: DataFrame, *names: str) -> DataFrame:
    """Bookings whose status name is one of ``names``, each booking once.

    The status dimension is tiny, so the semi join is planned as a broadcast
    from its file statistics; the booking side is never shuffled for it.
    """
    kept = bookings.join(status_ids(statuses, *names), "status_id", "left_semi")
    return distinct_bookings(kept)


def active_bookings(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Bookings with status ``active``, each booking once."""
    return with_status(bookings, statuses, ACTIVE)


def sales_extract(
    bookings: DataFrame, statuses: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """Active bookings with service date in ``[start, end)``, times split up.

    Service and checkout times are split into timestamp, date and ``HH:mm:ss``
    text. Bookings made after their service time are kept (see
    :func:`booked_before_service` to drop them).
    """
    cols = ["booking_id", "item_id", "option_id", "service_ts", "booked_ts", "qty", "status_id"]
    b = bookings.select(*cols).where(day_range("service_ts", start, end))
    b = active_bookings(b, statuses)
    return b.select(
        "booking_id",
        "item_id",
        "option_id",
        "service_ts",
        F.to_date("service_ts").alias("service_date"),
        F.date_format("service_ts", "HH:mm:ss").alias("service_time"),
        "booked_ts",
        F.to_date("booked_ts").alias("booked_date"),
        F.date_format("booked_ts", "HH:mm:ss").alias("booked_time"),
        "qty",
    )


def booked_before_service(bookings: DataFrame) -> DataFrame:
    """Bookings made strictly before their service starts, each once."""
    return distinct_bookings(bookings.where(F.col("booked_ts") < F.col("service_ts")))


REASONS = ("unknown_status", "null_qty", "booked_after_service")


def validate_bookings(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Check each booking and give the first failing reason (NULL if valid).

    Checks, in order: the status id is known, the quantity is present, the
    booking was made before the service time. All booking columns are kept
    so that valid and rejected rows can be written on from this result.
    """
    known = statuses.select("status_id", F.lit(True).alias("_known"))
    b = distinct_bookings(bookings).join(known, "status_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit(REASONS[0]))
        .when(F.col("qty").isNull(), F.lit(REASONS[1]))
        .when(F.col("booked_ts") >= F.col("service_ts"), F.lit(REASONS[2]))
    )
    return b.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()).drop("_known")


def duplicate_booking_ids(bookings: DataFrame) -> DataFrame:
    """Booking ids stored more than once, with their number of copies."""
    return (
        bookings.groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
