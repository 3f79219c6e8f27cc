"""Profiles and rankings: group counts and shares, key checks, top-k reports.

Totals for shares are scalar subqueries (computed once from partial
aggregates), never a join or a global window over all rows. Top-k uses
Spark's partial top-k per task, so only k rows per task reach the final
step; ties are broken by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, as_date
from demandkit.functions.numeric import percent, ratio


def duplicate_key_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, distinct key count (NULL is a value) and whether they differ."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n").cast("long"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_keys")
    ).select("row_count", "distinct_keys", (F.col("row_count") != F.col("distinct_keys")).alias("has_duplicates"))


def group_count(df: DataFrame, cols: list[str], ascending: bool = False) -> DataFrame:
    """Rows per group, ordered by count (ties by the group columns)."""
    n = F.col("n").asc() if ascending else F.col("n").desc()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).orderBy(n, *cols)


def group_count_share(df: DataFrame, cols: list[str], places: int = 2) -> DataFrame:
    """Rows per group and the group's percent of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return g.select(*cols, "n", percent(F.col("n"), total, places).alias("pct"))


def group_sum_share(df: DataFrame, cols: list[str], sum_col: str, places: int = 2) -> DataFrame:
    """Sum of a measure per group and its percent of the grand total."""
    total = df.agg(F.sum(sum_col)).scalar()
    g = df.groupBy(*cols).agg(F.sum(sum_col).alias(sum_col))
    return g.select(*cols, sum_col, percent(F.col(sum_col), total, places).alias("pct"))


def subgroup_share(df: DataFrame, parent: list[str], child: list[str], places: int = 2) -> DataFrame:
    """Rows per subgroup, its parent group's rows, and its percent of the parent.

    One aggregate, then a window over the (small) aggregated rows; NULL keys
    form their own groups.
    """
    g = df.groupBy(*parent, *child).agg(F.count(F.lit(1)).alias("n"))
    parent_n = F.sum("n").over(Window.partitionBy(*parent))
    g = g.withColumn("parent_n", parent_n.cast("long"))
    return g.withColumn("pct", percent(F.col("n"), F.col("parent_n"), places))


def top_k(df: DataFrame, keys: list[str], metric: str, k: int, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``metric`` (ties by key), ranked 1..k."""
    top = df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(c).asc() for c in keys]).limit(k)
    if rank_col is None:
        return top
    # At most k rows remain, so a global window over them is cheap.
    w = Window.orderBy(F.col(metric).desc_nulls_last(), *[F.col(c).asc() for c in keys])
    return top.withColumn(rank_col, F.row_number().over(w))


def page_view_counts(views: DataFrame) -> DataFrame:
    """Views per item (each view id once), with the first and last view time."""
    return views.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count_distinct("view_id").alias("views"),
        F.min("view_ts").alias("first_view_ts"),
        F.max("view_ts").alias("last_view_ts"),
    )


def enrich_location_category(items: DataFrame, locations: DataFrame) -> DataFrame:
    """Items with their location name, two category levels and a label.

    The label joins location name and second category with ``_``, skipping
    NULL parts (empty when both are NULL).
    """
    loc = locations.select("location_id", "location_name")
    j = items.join(loc, "location_id", "left")
    return j.select(
        "item_id", "location_id", "location_name", "category_1", "category_2",
        F.concat_ws("_", "location_name", "category_2").alias("label"),
    )


def group_weekly_demand(weekly: DataFrame, labels: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Weekly tickets, selling items and growth on the year before, per label and week of one shared grid.

    ``labels`` has one ``label`` per item; items without one share the empty
    label. A label has at most one entry per week of the grid, whatever the
    number of its items.
    """
    labelled = weekly.join(labels.select("item_id", "label"), "item_id", "left").fillna("", ["label"])
    per_week = labelled.groupBy("label", "week_start").agg(
        F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"), F.count(F.lit(1)).alias("selling_items"))
    sold = F.map_from_entries(F.collect_list(F.struct("week_start", F.struct("qty", "selling_items"))))
    weeks = F.sequence(F.lit(as_date(start)), F.lit(as_date(end)), F.expr("INTERVAL 7 DAYS"))
    grid = per_week.groupBy("label").agg(sold.alias("_sold")).select("label", "_sold", F.explode(weeks).alias("week_start"))
    found = F.try_element_at("_sold", F.col("week_start"))
    dense = grid.select("label", "week_start", *[F.coalesce(found[c], F.lit(0)).alias(c) for c in ("qty", "selling_items")])
    last_year = F.lag("qty", 52).over(Window.partitionBy("label").orderBy("week_start"))
    dense = dense.withColumn("qty_last_year", last_year)
    return dense.withColumn("growth", ratio(F.col("qty") - F.col("qty_last_year"), F.col("qty_last_year")))
