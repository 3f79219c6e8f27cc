"""The forecast archive: runs, snapshots and comparisons with booked sales.

The archive is keyed by (snapshot date, service date, item). Joins with the
daily series are equi-joins on (item, service date), so both sides are
hash-partitioned once on the same keys and chained joins reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, as_date
from demandkit.functions.numeric import ratio

ARCHIVE_COLS = ["snapshot_date", "service_date", "item_id", "growth_rate", "forecast", "actual"]


def forecast_snapshot(archive: DataFrame, snapshot: DateLike, start: DateLike, end: DateLike) -> DataFrame:
    """One run's rows for service dates in ``[start, end)``."""
    return archive.where(
        (F.col("snapshot_date") == F.lit(as_date(snapshot)))
        & (F.col("service_date") >= F.lit(as_date(start)))
        & (F.col("service_date") < F.lit(as_date(end)))
    ).select(*ARCHIVE_COLS)


def snapshot_dates(archive: DataFrame) -> DataFrame:
    """Distinct run dates, ascending."""
    return archive.select("snapshot_date").distinct().orderBy("snapshot_date")


def monthly_snapshots(archive: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The last run date of each calendar month within ``[start, end)``."""
    a = archive.where(
        (F.col("snapshot_date") >= F.lit(as_date(start))) & (F.col("snapshot_date") < F.lit(as_date(end)))
    )
    return a.groupBy(F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month")).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def forecast_snapshots(archive: DataFrame, dates: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Archive rows of the runs listed in ``dates`` (its columns carried along).

    The date table has one row per run, a size bounded by the number of runs,
    which is tiny next to the archive; Spark broadcasts it from statistics.
    """
    a = archive.where(
        (F.col("service_date") >= F.lit(as_date(start))) & (F.col("service_date") < F.lit(as_date(end)))
    )
    return a.join(dates, "snapshot_date", "inner")


def align_forecasts(archive_run: DataFrame, daily: DataFrame, model: DataFrame, keys=("item_id",),
                    date_col: str = "service_date") -> DataFrame:
    """Archive forecasts and a model forecast side by side on the item-days with sales.

    ``model`` has columns ``keys, date_col, forecast_model``.
    """
    keys = list(keys)
    a = archive_run.select(*keys, date_col, F.col("actual").alias("actual_archive"),
                           F.col("forecast").alias("forecast_archive"))
    d = daily.select(*keys, date_col, F.col("qty").alias("actual_sales"))
    j = a.join(d, keys + [date_col], "inner").join(model, keys + [date_col], "left")
    return j.select(*keys, date_col, "actual_sales", "actual_archive", "forecast_model", "forecast_archive")


def reconcile_actuals(archive: DataFrame, daily: DataFrame) -> DataFrame:
    """Matched archive rows and how often their actual differs from booked sales.

    Two NULLs agree; a NULL against a value disagrees.
    """
    j = archive.select("item_id", "service_date", "actual").join(
        daily.select("item_id", "service_date", "qty"), ["item_id", "service_date"], "inner")
    n = F.count(F.lit(1))
    bad = F.count_if(~F.col("actual").eqNullSafe(F.col("qty")))
    return j.agg(n.alias("matched_rows"), bad.alias("mismatched_rows"), ratio(bad, n).alias("mismatch_share"))


def forecast_coverage(archive: DataFrame, daily: DataFrame, before: DateLike) -> DataFrame:
    """Share of archive rows with booked sales, and unmatched rows still reporting tickets."""
    base = archive.where(F.col("service_date") < F.lit(as_date(before))).select("item_id", "service_date", "actual")
    marks = daily.select("item_id", "service_date", F.lit(True).alias("_m"))
    j = base.join(marks, ["item_id", "service_date"], "left")
    n = F.count(F.lit(1))
    matched = F.count_if(F.col("_m").isNotNull())
    orphan = F.count_if(F.col("_m").isNull() & F.col("actual").isNotNull() & (F.col("actual") != 0))
    return j.agg(
        n.alias("archive_rows"),
        matched.alias("matched_rows"),
        ratio(matched, n).alias("matched_share"),
        orphan.alias("orphan_nonzero_rows"),
        ratio(orphan, n).alias("orphan_nonzero_share"),
        F.count_distinct(F.when(F.col("_m").isNotNull(), F.col("item_id"))).alias("matched_items"),
    )


def accuracy_by_run(archive_runs: DataFrame) -> DataFrame:
    """Per run: rows, scored rows (forecast and actual present), WAPE and bias."""
    both = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    diff = F.when(both, F.col("forecast") - F.col("actual"))
    act = F.when(both, F.col("actual"))
    return archive_runs.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(both).alias("scored_rows"),
        ratio(F.sum(F.abs(diff)), F.sum(act)).alias("wape"),
        ratio(F.sum(diff), F.sum(act)).alias("bias"),
    )
