"""Availability jobs: online status, lifetimes, option versions and slot capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import ts_lit
from demandkit.operators import availability as V
from demandkit.operators.bookings import distinct_bookings
from demandkit.plans.common import DAILY_SALES_SQL, EXTRACTION_DAY, daily, load
from demandkit.session import new_run_dir
from demandkit.sources.sinks import write_parquet

YEAR_START, YEAR_END = "2025-01-01", "2025-12-31"


def status_intervals(spark: SparkSession, data_dir: str, as_of=EXTRACTION_DAY) -> DataFrame:
    """Each tour's update log compacted into intervals of constant online flag."""
    (log,) = load(spark, data_dir, "status_log")
    return V.status_intervals(log, as_of)


STATUS_INTERVALS_SQL = """
WITH r AS (SELECT item_id, is_online, update_ts, change_ts FROM status_log
           WHERE is_online IS NOT NULL AND update_ts < TIMESTAMP '2026-07-01'),
o AS (SELECT *, lag(is_online) OVER (PARTITION BY item_id ORDER BY update_ts, change_ts, is_online) AS p FROM r),
s AS (SELECT * FROM o WHERE p IS NULL OR p <> is_online)
SELECT item_id, is_online, lag(is_online) OVER w AS prev_is_online, update_ts AS valid_from,
       COALESCE(lead(update_ts) OVER w, TIMESTAMP '2026-07-01') AS valid_to
FROM s WINDOW w AS (PARTITION BY item_id ORDER BY update_ts, change_ts, is_online)
"""


def daily_online_minutes(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END, as_of=EXTRACTION_DAY,
                         out_dir: str | None = None) -> DataFrame:
    """Minutes online per tour and day over a range (dense), written as a daily table."""
    (log,) = load(spark, data_dir, "status_log")
    intervals = V.status_intervals(log, as_of)
    items = log.select("item_id").distinct()
    out = (out_dir or new_run_dir(spark, "daily_online_minutes")) + "/daily_online"
    write_parquet(V.daily_online_minutes(intervals, items, start, end), out, overwrite=True)
    return spark.read.parquet(out)


DAILY_ONLINE_MINUTES_SQL = f"""
WITH i AS ({STATUS_INTERVALS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
g AS (SELECT DISTINCT item_id FROM status_log),
m AS (SELECT g.item_id, d.day,
        COALESCE(SUM(CASE WHEN i.item_id IS NOT NULL THEN greatest(0, epoch(least(i.valid_to, d.day + INTERVAL 1 DAY)) - epoch(greatest(i.valid_from, CAST(d.day AS TIMESTAMP)))) END), 0) / 60.0 AS minutes
      FROM g CROSS JOIN d LEFT JOIN i ON i.item_id = g.item_id AND i.is_online
        AND i.valid_from < d.day + INTERVAL 1 DAY AND i.valid_to > CAST(d.day AS TIMESTAMP)
      GROUP BY 1, 2)
SELECT item_id, day, minutes, round(CAST(minutes / 1440.0 AS DECIMAL(38, 12)), 5) AS share FROM m
"""


def active_calendar(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Per launched tour and day, 1 when live according to its first and last online dates."""
    (tours,) = load(spark, data_dir, "tours")
    return V.active_calendar(tours, start, end)


ACTIVE_CALENDAR_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT t.item_id, d.day,
  CAST(CASE WHEN d.day >= CAST(t.first_online_ts AS DATE)
        AND (t.is_online OR t.last_online_ts IS NULL OR d.day <= CAST(t.last_online_ts AS DATE)) THEN 1 ELSE 0 END AS INTEGER) AS active
FROM tours t CROSS JOIN d WHERE t.first_online_ts IS NOT NULL
"""


def daily_active_share(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Per day, live tours and their percent of all launched-ever tours."""
    (tours,) = load(spark, data_dir, "tours")
    return V.daily_active_share(tours, start, end)


DAILY_ACTIVE_SHARE_SQL = f"""
SELECT day, SUM(active) AS active_items, COUNT(*) AS all_items,
       round(CAST(100 * SUM(active) AS DECIMAL(38, 10)) / COUNT(*), 2) AS pct_active
FROM ({ACTIVE_CALENDAR_SQL}) GROUP BY 1
"""


def lifetime_daily_seconds(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Seconds of each day inside each tour's online lifetime."""
    (tours,) = load(spark, data_dir, "tours")
    return V.lifetime_daily_seconds(tours, start, end)


LIFETIME_DAILY_SECONDS_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
t AS (SELECT item_id, first_online_ts AS s,
             CASE WHEN NOT is_online AND last_online_ts IS NOT NULL THEN last_online_ts END AS e
      FROM tours WHERE first_online_ts IS NOT NULL),
x AS (SELECT t.item_id, d.day,
        greatest(0, epoch(least(COALESCE(t.e, d.day + INTERVAL 1 DAY), d.day + INTERVAL 1 DAY))
                    - epoch(greatest(t.s, CAST(d.day AS TIMESTAMP)))) AS seconds
      FROM t CROSS JOIN d)
SELECT item_id, day, seconds, round(CAST(seconds * 100 / 86400.0 AS DECIMAL(38, 12)), 2) AS pct FROM x
"""


def scd2_daily_seconds(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Seconds per option and day during which an active option version was valid."""
    (history,) = load(spark, data_dir, "option_history")
    return V.scd2_daily_seconds(history, start, end)


SCD2_DAILY_SECONDS_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
v AS (SELECT option_id, valid_from AS s, COALESCE(valid_to, TIMESTAMP '9999-12-31') AS e FROM option_history
      WHERE status = 'active'),
x AS (SELECT v.option_id, d.day,
        SUM(greatest(0, epoch(least(v.e, d.day + INTERVAL 1 DAY)) - epoch(greatest(v.s, CAST(d.day AS TIMESTAMP))))) AS seconds
      FROM v JOIN d ON v.s < d.day + INTERVAL 1 DAY AND v.e > CAST(d.day AS TIMESTAMP) GROUP BY 1, 2)
SELECT option_id, day, seconds, round(CAST(seconds * 100 / 86400.0 AS DECIMAL(38, 12)), 2) AS pct FROM x
WHERE seconds > 0
"""


def partial_availability(spark: SparkSession, data_dir: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Option-days bookable for only part of the day."""
    return V.partial_availability(scd2_daily_seconds(spark, data_dir, start, end))


PARTIAL_AVAILABILITY_SQL = f"SELECT * FROM ({SCD2_DAILY_SECONDS_SQL}) WHERE pct > 0 AND pct < 100"


def capacity_as_of(spark: SparkSession, data_dir: str, slot_date="2026-07-15",
                   instant=dt.datetime(2026, 6, 17, 12, 0, 0)) -> DataFrame:
    """Slot capacity for one service date as it stood at a past instant."""
    (slots,) = load(spark, data_dir, "slot_history")
    return V.capacity_as_of(slots, slot_date, instant)


_SLOT_SELECT = ("SELECT item_id, option_id, slot_ts, is_available, vacancies, reserved_vacancies, max_vacancies, "
                "availability_type, unavailable_reasons, bookable_until, valid_from FROM slot_history "
                "WHERE CAST(slot_ts AS DATE) = DATE '2026-07-15' AND NOT is_deletion ")
CAPACITY_AS_OF_SQL = _SLOT_SELECT + (
    "AND valid_from <= TIMESTAMP '2026-06-17 12:00:00' "
    "AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-06-17 12:00:00')")


def capacity_during_day(spark: SparkSession, data_dir: str, slot_date="2026-07-15", day="2026-06-17") -> DataFrame:
    """All slot versions valid at any moment of a booking day, for one service date."""
    (slots,) = load(spark, data_dir, "slot_history")
    return V.capacity_during_day(slots, slot_date, day)


CAPACITY_DURING_DAY_SQL = _SLOT_SELECT + (
    "AND valid_from < TIMESTAMP '2026-06-18' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-06-17')")


def capacity_when_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many places a tour still offered for the service day when each booking was made."""
    bookings, slots = load(spark, data_dir, "bookings", "slot_history")
    once = distinct_bookings(bookings.select("booking_id", "item_id", "service_ts", "booked_ts"))
    return V.capacity_when_booked(once, slots).select(
        "booking_id", "item_id", "service_date", "booked_ts", "versions", "places_left")


CAPACITY_WHEN_BOOKED_SQL = """
WITH b AS (SELECT DISTINCT booking_id, item_id, CAST(service_ts AS DATE) AS service_date, booked_ts FROM bookings),
s AS (SELECT * FROM slot_history WHERE NOT is_deletion)
SELECT b.booking_id, b.item_id, b.service_date, b.booked_ts, COUNT(s.item_id) AS versions,
       SUM(CASE WHEN s.is_available THEN s.vacancies WHEN s.item_id IS NOT NULL THEN 0 END) AS places_left
FROM b LEFT JOIN s ON s.item_id = b.item_id AND CAST(s.slot_ts AS DATE) = b.service_date
  AND s.valid_from <= b.booked_ts AND (s.valid_to IS NULL OR b.booked_ts < s.valid_to)
GROUP BY 1, 2, 3, 4
"""


def sold_out_days(spark: SparkSession, data_dir: str, until=EXTRACTION_DAY, days: int = 30) -> DataFrame:
    """Past tour days with the time they were sold out in the month before service, and the tickets they sold.

    Sales of days that sold out understate their demand.
    """
    (slots,) = load(spark, data_dir, "slot_history")
    time = V.sold_out_time(slots.where(F.col("slot_ts") < ts_lit(until)), days)
    return time.join(daily(spark, data_dir, end=until), ["item_id", "service_date"], "left").fillna(0, ["qty"])


SOLD_OUT_DAYS_SQL = f"""
WITH v AS (
  SELECT item_id, CAST(slot_ts AS DATE) AS service_date, is_available AND vacancies > 0 AS free,
         greatest(valid_from, date_trunc('day', slot_ts) - INTERVAL 30 DAY) AS s,
         least(COALESCE(valid_to, TIMESTAMP '9999-01-01'), date_trunc('day', slot_ts)) AS e
  FROM slot_history WHERE NOT is_deletion AND slot_ts < TIMESTAMP '2026-07-01'),
k AS (SELECT * FROM v WHERE s < e),
p AS (SELECT item_id, service_date, s AS t FROM k UNION SELECT item_id, service_date, e FROM k),
i AS (SELECT *, lead(t) OVER (PARTITION BY item_id, service_date ORDER BY t) AS nxt FROM p),
c AS (SELECT i.item_id, i.service_date, i.t, epoch(i.nxt - i.t) / 60 AS minutes, bool_or(COALESCE(k.free, false)) AS free
      FROM i JOIN k ON k.item_id = i.item_id AND k.service_date = i.service_date AND k.s <= i.t AND i.t < k.e
      GROUP BY ALL)
SELECT c.item_id, c.service_date, SUM(minutes) AS known_minutes, SUM(CASE WHEN free THEN 0 ELSE minutes END) AS sold_out_minutes,
       MIN(CASE WHEN NOT free THEN t END) AS first_sold_out_ts, COALESCE(MAX(d.qty), 0) AS qty
FROM c LEFT JOIN ({DAILY_SALES_SQL}) d ON d.item_id = c.item_id AND d.service_date = c.service_date
GROUP BY 1, 2
"""
