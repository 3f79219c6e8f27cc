"""Profile and ranking jobs over bookings, tours, changes and page views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.dates import day_range, week_start
from demandkit.functions.numeric import ratio
from demandkit.operators import bookings as B
from demandkit.operators import profile as P
from demandkit.plans.common import ACTIVE_BOOKINGS_SQL, EXTRACTION_DAY, active_sales, daily, load
from demandkit.sources.sinks import write_table
from demandkit.sources.tables import Catalog


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per tour over the whole log."""
    (views,) = load(spark, data_dir, "page_views")
    return P.page_view_counts(views)


PAGE_VIEW_COUNTS_SQL = """
SELECT item_id, COUNT(DISTINCT view_id) AS views, MIN(view_ts) AS first_view_ts, MAX(view_ts) AS last_view_ts
FROM page_views WHERE item_id IS NOT NULL GROUP BY 1
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether booking ids repeat in the stored booking table."""
    (bookings,) = load(spark, data_dir, "bookings")
    return P.duplicate_key_report(bookings.select("booking_id"), ["booking_id"])


DUPLICATE_KEY_REPORT_SQL = """
SELECT COUNT(*) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT booking_id FROM bookings)) AS distinct_keys,
       COUNT(*) <> (SELECT COUNT(*) FROM (SELECT DISTINCT booking_id FROM bookings)) AS has_duplicates
FROM bookings
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored booking rows per status id, largest first."""
    (bookings,) = load(spark, data_dir, "bookings")
    return P.group_count(bookings, ["status_id"])


GROUP_COUNT_SQL = "SELECT status_id, COUNT(*) AS n FROM bookings GROUP BY 1 ORDER BY n DESC, status_id"


def group_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tours per first-level category and their percent of all tours."""
    (tours,) = load(spark, data_dir, "tours")
    return P.group_count_share(tours, ["category_1"])


GROUP_COUNT_SHARE_SQL = """
SELECT category_1, COUNT(*) AS n, round(CAST(100 * COUNT(*) AS DECIMAL(38, 10)) / (SELECT COUNT(*) FROM tours), 2) AS pct
FROM tours GROUP BY 1
"""


def group_sum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active revenue per item and its percent of all active revenue."""
    bookings, statuses = load(spark, data_dir, "bookings", "statuses")
    active = B.active_bookings(bookings.select("booking_id", "item_id", "revenue", "status_id"), statuses)
    return P.group_sum_share(active, ["item_id"], "revenue")


GROUP_SUM_SHARE_SQL = f"""
WITH a AS ({ACTIVE_BOOKINGS_SQL}), t AS (SELECT SUM(revenue) AS total FROM a)
SELECT item_id, SUM(revenue) AS revenue,
       round(CAST(100 * SUM(revenue) AS DECIMAL(38, 10)) / NULLIF((SELECT total FROM t), 0), 2) AS pct
FROM a GROUP BY 1
"""


def subgroup_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tours per location, category and online flag, with the parent count and percent."""
    (tours,) = load(spark, data_dir, "tours")
    return P.subgroup_share(tours, ["location_id", "category_1"], ["is_online"]).select(
        "location_id", "category_1", "is_online", "n", "parent_n", "pct")


SUBGROUP_SHARE_SQL = """
WITH g AS (SELECT location_id, category_1, is_online, COUNT(*) AS n FROM tours GROUP BY ALL)
SELECT *, SUM(n) OVER (PARTITION BY location_id, category_1) AS parent_n,
       round(CAST(100 * n AS DECIMAL(38, 10)) / SUM(n) OVER (PARTITION BY location_id, category_1), 2) AS pct
FROM g
"""


def top_by_quantity(spark: SparkSession, data_dir: str, year: int = 2024, k: int = 10) -> DataFrame:
    """The k items with the most active tickets bought in a year."""
    sales = active_sales(spark, data_dir, where=day_range("booked_ts", dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    per_item = sales.groupBy("item_id").agg(F.sum("qty").alias("qty"))
    return P.top_k(per_item, ["item_id"], "qty", k)


TOP_BY_QUANTITY_SQL = f"""
SELECT item_id, qty, CAST(row_number() OVER (ORDER BY qty DESC NULLS LAST, item_id) AS INTEGER) AS rank FROM (
  SELECT item_id, SUM(qty) AS qty FROM ({ACTIVE_BOOKINGS_SQL}) WHERE year(booked_ts) = 2024 GROUP BY 1)
ORDER BY qty DESC NULLS LAST, item_id LIMIT 10
"""


def top_with_options(spark: SparkSession, data_dir: str, year: int = 2024, k: int = 10) -> DataFrame:
    """Top items by valid bookings in a purchase year, expanded to the options sold.

    Valid: not fraud and not cancelled (any status). The item totals are
    repeated on each option row; option titles come from the option table.
    """
    bookings, options = load(spark, data_dir, "bookings", "tour_options")
    b = bookings.select("booking_id", "item_id", "option_id", "booked_ts", "cancelled_ts", "qty", "revenue",
                        "is_fraud").where(
        day_range("booked_ts", dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
        & ~F.col("is_fraud") & F.col("cancelled_ts").isNull())
    b = B.distinct_bookings(b)
    per_item = b.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.sum("qty").alias("total_qty"),
        F.round(F.sum("revenue"), 2).cast("decimal(28,2)").alias("total_revenue"),
    )
    top = P.top_k(per_item, ["item_id"], "booking_count", k, rank_col=None)
    # ``top`` holds at most k rows, a bound set by the caller.
    sold = b.select("item_id", "option_id").distinct().join(F.broadcast(top), "item_id", "inner")
    titles = options.select("option_id", F.col("title").alias("option_title"))
    return sold.join(titles, "option_id", "left").select(
        "item_id", "booking_count", "total_qty", "total_revenue", "option_id", "option_title")


TOP_WITH_OPTIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE year(booked_ts) = 2024 AND NOT is_fraud AND cancelled_ts IS NULL),
t AS (SELECT item_id, COUNT(*) AS booking_count, SUM(qty) AS total_qty, round(SUM(revenue), 2) AS total_revenue
      FROM b GROUP BY 1 ORDER BY booking_count DESC, item_id LIMIT 10),
o AS (SELECT DISTINCT item_id, option_id FROM b)
SELECT t.item_id, t.booking_count, t.total_qty, t.total_revenue, o.option_id, x.title AS option_title
FROM t JOIN o USING (item_id) LEFT JOIN tour_options x ON x.option_id = o.option_id
"""


def top_by_selling_days(spark: SparkSession, data_dir: str, since="2025-01-01", k: int = 10) -> DataFrame:
    """Items selling on the most distinct purchase dates since a start date."""
    sales = active_sales(spark, data_dir, where=F.col("booked_ts") >= F.lit(since).cast("timestamp_ntz"))
    per_item = sales.groupBy("item_id").agg(
        F.count_distinct(F.to_date("booked_ts")).alias("selling_days"), F.sum("qty").alias("qty"))
    return P.top_k(per_item, ["item_id"], "selling_days", k)


TOP_BY_SELLING_DAYS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY selling_days DESC, item_id) AS INTEGER) AS rank FROM (
  SELECT item_id, COUNT(DISTINCT CAST(booked_ts AS DATE)) AS selling_days, SUM(qty) AS qty
  FROM ({ACTIVE_BOOKINGS_SQL}) WHERE booked_ts >= TIMESTAMP '2025-01-01' GROUP BY 1)
ORDER BY selling_days DESC, item_id LIMIT 10
"""


def latest_change_days(spark: SparkSession, data_dir: str, since="2026-01-01", k: int = 10) -> DataFrame:
    """The latest capture days of the change log, with distinct event counts."""
    (changes,) = load(spark, data_dir, "booking_changes")
    c = changes.select("change_seq", "change_ts").where(F.col("change_ts") >= F.lit(since).cast("timestamp_ntz"))
    per_day = c.groupBy(F.to_date("change_ts").alias("capture_date")).agg(
        F.count_distinct("change_seq").alias("events"))
    return per_day.orderBy(F.col("capture_date").desc()).limit(k)


LATEST_CHANGE_DAYS_SQL = """
SELECT CAST(change_ts AS DATE) AS capture_date, COUNT(DISTINCT change_seq) AS events FROM booking_changes
WHERE change_ts >= TIMESTAMP '2026-01-01' GROUP BY 1 ORDER BY 1 DESC LIMIT 10
"""


def enrich_location_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tour with its location name, categories and location-category label."""
    tours, locations = load(spark, data_dir, "tours", "locations")
    return P.enrich_location_category(tours, locations)


ENRICH_LOCATION_CATEGORY_SQL = """
SELECT t.item_id, t.location_id, l.location_name, t.category_1, t.category_2,
       concat_ws('_', l.location_name, t.category_2) AS label
FROM tours t LEFT JOIN locations l ON l.location_id = t.location_id
"""


def lead_time_distribution(spark: SparkSession, data_dir: str, year: int = 2024, k: int = 10,
                           max_lead: int = 30) -> DataFrame:
    """For the top sellers of a purchase year, tickets bought n days before service."""
    sales = active_sales(spark, data_dir, where=day_range("booked_ts", dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))
    per_item = sales.groupBy("item_id").agg(F.sum("qty").alias("qty"))
    top = P.top_k(per_item, ["item_id"], "qty", k, rank_col=None).select("item_id")
    lead = F.datediff(F.to_date("service_ts"), F.to_date("booked_ts"))
    # ``top`` holds at most k item ids.
    s = sales.join(F.broadcast(top), "item_id", "left_semi").withColumn("lead", lead)
    return s.where(F.col("lead").between(1, max_lead)).groupBy("item_id", "lead").agg(F.sum("qty").alias("qty"))


LEAD_TIME_DISTRIBUTION_SQL = f"""
WITH a AS (SELECT * FROM ({ACTIVE_BOOKINGS_SQL}) WHERE year(booked_ts) = 2024),
t AS (SELECT item_id FROM a GROUP BY 1 ORDER BY SUM(qty) DESC NULLS LAST, item_id LIMIT 10)
SELECT item_id, CAST(CAST(service_ts AS DATE) - CAST(booked_ts AS DATE) AS INTEGER) AS lead, SUM(qty) AS qty
FROM a WHERE item_id IN (SELECT item_id FROM t)
  AND CAST(service_ts AS DATE) - CAST(booked_ts AS DATE) BETWEEN 1 AND 30
GROUP BY 1, 2
"""


def tickets_kept_by_lead_time(spark: SparkSession, data_dir: str, year: int = 2024, k: int = 10,
                              max_lead: int = 30) -> DataFrame:
    """For the top sellers of a purchase year, tickets bought n days before service and how many stayed active."""
    bookings, statuses = load(spark, data_dir, "bookings", "statuses")
    bought = B.distinct_bookings(
        bookings.select("booking_id", "item_id", "service_ts", "booked_ts", "qty", "status_id").where(
            day_range("booked_ts", dt.date(year, 1, 1), dt.date(year + 1, 1, 1))))
    bought = bought.withColumn("qty", F.coalesce("qty", F.lit(0)))
    top = P.top_k(bought.groupBy("item_id").agg(F.sum("qty").alias("qty")), ["item_id"], "qty", k, rank_col=None)
    active = statuses.where(F.col("status_name") == "active").select("status_id", F.lit(True).alias("_active"))
    lead = F.datediff(F.to_date("service_ts"), F.to_date("booked_ts"))
    # ``top`` holds at most k item ids.
    rows = bought.join(F.broadcast(top.select("item_id")), "item_id", "left_semi").withColumn("lead", lead)
    rows = rows.where(F.col("lead").between(1, max_lead)).join(active, "status_id", "left")
    kept = F.sum(F.when(F.col("_active"), F.col("qty")).otherwise(0))
    per_lead = rows.groupBy("item_id", "lead").agg(F.sum("qty").alias("qty"), kept.alias("active_qty"))
    return per_lead.withColumn("kept_share", ratio(F.col("active_qty"), F.col("qty")))


TICKETS_KEPT_BY_LEAD_TIME_SQL = """
WITH b AS (SELECT DISTINCT * REPLACE (COALESCE(qty, 0) AS qty) FROM bookings WHERE year(booked_ts) = 2024),
t AS (SELECT item_id FROM b GROUP BY 1 ORDER BY SUM(qty) DESC, item_id LIMIT 10),
r AS (SELECT item_id, CAST(CAST(service_ts AS DATE) - CAST(booked_ts AS DATE) AS INTEGER) AS lead, qty,
             status_id IN (SELECT status_id FROM statuses WHERE status_name = 'active') AS active
      FROM b WHERE item_id IN (SELECT item_id FROM t))
SELECT item_id, lead, SUM(qty) AS qty, COALESCE(SUM(qty) FILTER (WHERE active), 0) AS active_qty,
       COALESCE(SUM(qty) FILTER (WHERE active), 0) / NULLIF(SUM(qty), 0)::DOUBLE AS kept_share
FROM r WHERE lead BETWEEN 1 AND 30 GROUP BY 1, 2
"""


def page_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, bookings and bookings per view of each item and week, to compare traffic with demand.

    Both logs are counted in one aggregate, so weeks with only one of them stay.
    """
    views, bookings = load(spark, data_dir, "page_views", "bookings")
    viewed = views.select("view_id", "item_id", "view_ts").where("item_id IS NOT NULL").dropDuplicates(["view_id"])
    booked = B.distinct_bookings(bookings.select("booking_id", "item_id", "booked_ts"))
    both = viewed.select("item_id", week_start("view_ts").alias("week_start"), F.lit(1).alias("v"), F.lit(0).alias("b"))
    both = both.union(booked.select("item_id", week_start("booked_ts"), F.lit(0), F.lit(1)))
    counts = both.groupBy("item_id", "week_start").agg(F.sum("v").alias("views"), F.sum("b").alias("bookings"))
    return counts.withColumn("conversion", ratio(F.col("bookings"), F.col("views")))


PAGE_VIEW_CONVERSION_SQL = """
WITH e AS (
  SELECT item_id, CAST(date_trunc('week', view_ts) AS DATE) AS week_start, 1 AS v, 0 AS b
  FROM (SELECT DISTINCT * FROM page_views WHERE item_id IS NOT NULL)
  UNION ALL
  SELECT item_id, CAST(date_trunc('week', booked_ts) AS DATE), 0, 1 FROM (SELECT DISTINCT * FROM bookings))
SELECT item_id, week_start, SUM(v) AS views, SUM(b) AS bookings, SUM(b) / NULLIF(SUM(v), 0)::DOUBLE AS conversion
FROM e GROUP BY 1, 2
"""


def tour_profile(spark: SparkSession, catalog: Catalog, until=EXTRACTION_DAY) -> DataFrame:
    """Every tour's market, sales, traffic and archived forecast runs, to choose which tours to forecast.

    Reads catalog tables and stores the result as ``tour_profile`` beside them.
    """
    tours, locations, views, archive = load(spark, catalog, "tours", "locations", "page_views", "forecast_archive")
    sold = daily(spark, catalog, end=until).groupBy("item_id").agg(
        F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
        F.count(F.lit(1)).alias("selling_days"), F.sum("qty").alias("qty"))
    viewed = P.page_view_counts(views).select("item_id", "views")
    runs = archive.groupBy("item_id").agg(F.count_distinct("snapshot_date").alias("forecast_runs"))
    named = tours.join(locations.select("location_id", "location_name"), "location_id", "left").select(
        "item_id", F.concat_ws("_", "location_name", "category_2").alias("label"), "is_online")
    for part in (sold, viewed, runs):
        named = named.join(part, "item_id", "left")
    return write_table(named.fillna(0, ["selling_days", "qty", "views", "forecast_runs"]), catalog.name_of("tour_profile"))
