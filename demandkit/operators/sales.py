"""Demand series from bookings: daily, weekly, per option and per purchase day.

All roll-ups are hash aggregates with map-side partial sums, so a hot tour
costs one partial row per task rather than a skewed shuffle. Date ranges
are applied to raw timestamps before any shuffle so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.dates import (
    DateLike,
    as_date,
    day_range,
    monday_after,
    monday_on_or_before,
    ts_lit,
    week_start,
)
from demandkit.operators.bookings import active_bookings, distinct_bookings

_SALE_COLS = ["booking_id", "item_id", "option_id", "service_ts", "booked_ts", "qty", "status_id"]


def active_sales(
    bookings: DataFrame,
    statuses: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    end_inclusive: bool = False,
) -> DataFrame:
    """Active bookings (each once), pruned to the columns series need.

    ``start``/``end`` bound the service date; the end is exclusive unless
    ``end_inclusive``.
    """
    b = bookings.select(*_SALE_COLS)
    if start is not None or end is not None:
        lo = as_date(start) if start is not None else as_date("0001-01-01")
        hi = as_date(end) if end is not None else as_date("9999-12-31")
        if end_inclusive and end is not None:
            hi = hi.fromordinal(hi.toordinal() + 1)
        b = b.where(day_range("service_ts", lo, hi))
    return active_bookings(b, statuses)


def option_daily_sales(sales: DataFrame) -> DataFrame:
    """Tickets per item, option and service date (NULL when all are NULL)."""
    return sales.groupBy("item_id", "option_id", F.to_date("service_ts").alias("service_date")).agg(
        F.sum("qty").alias("qty")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Tickets per item and service date: the daily demand series."""
    return sales.groupBy("item_id", F.to_date("service_ts").alias("service_date")).agg(
        F.sum("qty").alias("qty")
    )


def weekly_sales(sales: DataFrame) -> DataFrame:
    """Tickets per item and Monday-start week."""
    return sales.groupBy("item_id", week_start("service_ts").alias("week_start")).agg(
        F.sum("qty").alias("qty")
    )


def sales_by_booking_date(sales: DataFrame, since: DateLike | None = None) -> DataFrame:
    """Tickets per item and purchase date: demand as it arrives."""
    s = sales if since is None else sales.where(F.col("booked_ts") >= ts_lit(since))
    return s.groupBy("item_id", F.to_date("booked_ts").alias("booked_date")).agg(F.sum("qty").alias("qty"))


def daily_booking_counts(
    bookings: DataFrame, start: DateLike, end: DateLike, status_id: int = 1
) -> DataFrame:
    """Distinct bookings with a status id per item and service date, both ends inclusive."""
    hi = as_date(end)
    b = bookings.select("booking_id", "item_id", "service_ts", "status_id").where(
        (F.col("status_id") == status_id)
        & day_range("service_ts", start, hi.fromordinal(hi.toordinal() + 1))
        & F.col("booking_id").isNotNull()
    )
    return (
        distinct_bookings(b)
        .groupBy("item_id", F.to_date("service_ts").alias("service_date"))
        .agg(F.count("booking_id").alias("bookings"))
    )


def whole_week_bounds(start: DateLike, end: DateLike, as_of: DateLike | None = None):
    """Widen ``[start, end]`` to ``[Monday on or before start, Monday after end)``.

    A Monday end gains a full week. Raises when the widened end is after
    ``as_of`` (the data would not be complete yet).
    """
    lo, hi = monday_on_or_before(start), monday_after(end)
    if as_of is not None and hi > as_date(as_of):
        raise ValueError(f"widened end {hi} is after the as-of date {as_date(as_of)}")
    return lo, hi


def whole_weeks(series: DataFrame, start: DateLike, end: DateLike, as_of: DateLike | None = None,
                date_col: str = "service_date") -> DataFrame:
    """Rows of a daily series inside the range widened to whole weeks."""
    lo, hi = whole_week_bounds(start, end, as_of)
    return series.where((F.col(date_col) >= F.lit(lo)) & (F.col(date_col) < F.lit(hi)))


def series_slice(series: DataFrame, ids: list, start: DateLike, end: DateLike,
                 key: str = "item_id", date_col: str = "service_date") -> DataFrame:
    """Rows of chosen series within ``[start, end)``, in key and date order."""
    return series.where(
        F.col(key).isin(list(ids))
        & (F.col(date_col) >= F.lit(as_date(start)))
        & (F.col(date_col) < F.lit(as_date(end)))
    ).orderBy(key, date_col)
