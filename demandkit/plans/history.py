"""Point-in-time jobs: what was on the books, and what the change log said, at a past day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import day_range
from demandkit.operators import history as H
from demandkit.operators.bookings import distinct_bookings
from demandkit.plans.common import load


def open_bookings_as_of(spark: SparkSession, data_dir: str, snapshot="2025-06-30") -> DataFrame:
    """Bookings open on a snapshot day."""
    (bookings,) = load(spark, data_dir, "bookings")
    return H.open_bookings_as_of(bookings, snapshot)


OPEN_BOOKINGS_AS_OF_SQL = """
SELECT DISTINCT booking_id, item_id, option_id, service_ts, booked_ts, cancelled_ts, qty FROM bookings
WHERE NOT is_fraud AND booked_ts < TIMESTAMP '2025-07-01' AND CAST(service_ts AS DATE) > DATE '2025-06-30'
  AND (cancelled_ts IS NULL OR cancelled_ts >= TIMESTAMP '2025-06-30')
"""


def on_the_books(spark: SparkSession, data_dir: str, snapshot="2025-06-30") -> DataFrame:
    """Tickets on the books per item and future service date at a snapshot day."""
    return H.on_the_books(open_bookings_as_of(spark, data_dir, snapshot))


ON_THE_BOOKS_SQL = f"""
SELECT item_id, CAST(service_ts AS DATE) AS service_date, SUM(qty) AS qty, COUNT(*) AS n_bookings
FROM ({OPEN_BOOKINGS_AS_OF_SQL}) GROUP BY 1, 2
"""


def _service_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    (bookings,) = load(spark, data_dir, "bookings")
    b = bookings.select("booking_id", "item_id", "service_ts", "booked_ts", "cancelled_ts", "qty").where(
        day_range("service_ts", dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    return distinct_bookings(b)


def booking_curve(spark: SparkSession, data_dir: str, year: int = 2025, max_lead: int = 30) -> DataFrame:
    """Tickets booked and not cancelled n days before service, per item, for a service year."""
    return H.booking_curve(_service_year(spark, data_dir, year), max_lead)


def _curve_sql(cancel_expr: str, source: str) -> str:
    return f"""
WITH b AS ({source}),
l AS (SELECT CAST(unnest(generate_series(1, 30)) AS INTEGER) AS lead)
SELECT b.item_id, CAST(l.lead AS INTEGER) AS lead, SUM(b.qty) AS qty
FROM b CROSS JOIN l
WHERE CAST(b.booked_ts AS DATE) <= CAST(b.service_ts AS DATE) - l.lead
  AND NOT ({cancel_expr} IS NOT NULL AND CAST({cancel_expr} AS DATE) <= CAST(b.service_ts AS DATE) - l.lead)
GROUP BY 1, 2
"""


BOOKING_CURVE_SQL = _curve_sql(
    "b.cancelled_ts", "SELECT DISTINCT * FROM bookings WHERE year(service_ts) = 2025")


def booking_curve_from_requests(spark: SparkSession, data_dir: str, year: int = 2025, max_lead: int = 30) -> DataFrame:
    """The booking curve with cancellation dates from the earliest cancellation request."""
    (requests,) = load(spark, data_dir, "cancellation_requests")
    b = _service_year(spark, data_dir, year).drop("cancelled_ts")
    b = b.join(H.earliest_request(requests), "booking_id", "left")
    return H.booking_curve(b, max_lead, cancelled_col="request_cancelled_ts")


BOOKING_CURVE_FROM_REQUESTS_SQL = _curve_sql(
    "b.req",
    "SELECT b.*, r.req FROM (SELECT DISTINCT * FROM bookings WHERE year(service_ts) = 2025) b "
    "LEFT JOIN (SELECT booking_id, MIN(cancelled_ts) AS req FROM cancellation_requests GROUP BY 1) r USING (booking_id)")


def booking_curve_from_cdc(spark: SparkSession, data_dir: str, start="2025-01-01", end="2026-01-01",
                           max_lead: int = 180) -> DataFrame:
    """Point-in-time active tickets per item, service date and days before, from the change log."""
    changes, options = load(spark, data_dir, "booking_changes", "tour_options")
    return H.booking_curve_from_cdc(changes, options, start, end, max_lead)


BOOKING_CURVE_FROM_CDC_SQL = """
WITH e AS (SELECT DISTINCT c.*, o.item_id, COALESCE(c.log_ts, c.created_ts) AS t
           FROM booking_changes c LEFT JOIN tour_options o ON o.option_id = c.option_id),
s AS (SELECT DISTINCT booking_id, CAST(unnest(generate_series(CAST(t AS DATE), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS snap
      FROM (SELECT booking_id, MIN(t) AS t FROM e GROUP BY 1)),
st AS (SELECT s.snap, e.*, row_number() OVER (PARTITION BY s.booking_id, s.snap ORDER BY e.t DESC, e.change_seq DESC) AS rn
       FROM s JOIN e ON e.booking_id = s.booking_id AND CAST(e.t AS DATE) <= s.snap)
SELECT item_id, CAST(service_ts AS DATE) AS service_date, CAST(CAST(service_ts AS DATE) - snap AS INTEGER) AS days_before,
       snap AS snapshot_date, SUM(qty) AS active_qty
FROM st WHERE rn = 1 AND operation <> 'd' AND status = 'active' AND year(service_ts) = 2025
  AND CAST(service_ts AS DATE) - snap BETWEEN 1 AND 180
GROUP BY 1, 2, 3, 4
"""


def cdc_state_as_of(spark: SparkSession, data_dir: str, as_of_day="2025-07-20", start="2025-08-01",
                    end="2025-09-01") -> DataFrame:
    """Latest known version of each booking at the end of a past day, for a month of service dates."""
    as_of_end = dt.date.fromisoformat(as_of_day) + dt.timedelta(days=1)
    changes, options = load(spark, data_dir, "booking_changes", "tour_options")
    state = H.cdc_state_as_of(changes, as_of_end).where(day_range("service_ts", start, end))
    return H.with_items(state, options).select(
        "booking_id", "item_id", "option_id", "service_ts", "status", "cancelled_ts", "qty", "price", "is_fraud",
        "operation", "last_change_ts")


CDC_STATE_AS_OF_SQL = """
WITH e AS (SELECT DISTINCT c.*, o.item_id FROM booking_changes c LEFT JOIN tour_options o ON o.option_id = c.option_id
           WHERE c.change_ts < TIMESTAMP '2025-07-21'),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY change_ts DESC, change_seq DESC) AS rn FROM e)
SELECT booking_id, item_id, option_id, service_ts, status, cancelled_ts, qty, price, is_fraud, operation,
       change_ts AS last_change_ts
FROM r WHERE rn = 1 AND operation <> 'd' AND service_ts >= TIMESTAMP '2025-08-01' AND service_ts < TIMESTAMP '2025-09-01'
"""


def as_of_audit(spark: SparkSession, data_dir: str, as_of_day="2025-07-20", start="2025-08-01",
                end="2025-09-01") -> DataFrame:
    """Booking counts per item and service date as known then and as stored now."""
    past = cdc_state_as_of(spark, data_dir, as_of_day, start, end)
    (bookings,) = load(spark, data_dir, "bookings")
    now = H.bookings_served_in(bookings.select("booking_id", "item_id", "service_ts", "cancelled_ts", "is_fraud"),
                               start, end)
    return H.as_of_audit(past, now).select(
        "item_id", "service_date", "past_total", "past_active", "past_cancelled", "past_fraud",
        "now_total", "now_active", "now_cancelled", "now_fraud", "total_ok", "active_ok")


AS_OF_AUDIT_SQL = f"""
WITH p AS (SELECT item_id, CAST(service_ts AS DATE) AS service_date, COUNT(*) AS past_total,
             COUNT(*) FILTER (WHERE cancelled_ts IS NULL AND NOT is_fraud) AS past_active,
             COUNT(*) FILTER (WHERE cancelled_ts IS NOT NULL) AS past_cancelled,
             COUNT(*) FILTER (WHERE is_fraud) AS past_fraud
           FROM ({CDC_STATE_AS_OF_SQL}) GROUP BY 1, 2),
n AS (SELECT item_id, CAST(service_ts AS DATE) AS service_date, COUNT(*) AS now_total,
             COUNT(*) FILTER (WHERE cancelled_ts IS NULL AND NOT is_fraud) AS now_active,
             COUNT(*) FILTER (WHERE cancelled_ts IS NOT NULL) AS now_cancelled,
             COUNT(*) FILTER (WHERE is_fraud) AS now_fraud
      FROM (SELECT DISTINCT * FROM bookings WHERE service_ts >= TIMESTAMP '2025-08-01' AND service_ts < TIMESTAMP '2025-09-01')
      GROUP BY 1, 2)
SELECT COALESCE(p.item_id, n.item_id) AS item_id, COALESCE(p.service_date, n.service_date) AS service_date,
       COALESCE(past_total, 0) AS past_total, COALESCE(past_active, 0) AS past_active,
       COALESCE(past_cancelled, 0) AS past_cancelled, COALESCE(past_fraud, 0) AS past_fraud,
       COALESCE(now_total, 0) AS now_total, COALESCE(now_active, 0) AS now_active,
       COALESCE(now_cancelled, 0) AS now_cancelled, COALESCE(now_fraud, 0) AS now_fraud,
       COALESCE(past_total, 0) <= COALESCE(now_total, 0) AS total_ok,
       COALESCE(past_active, 0) >= COALESCE(now_active, 0) AS active_ok
FROM p FULL OUTER JOIN n ON p.item_id IS NOT DISTINCT FROM n.item_id AND p.service_date = n.service_date
"""
