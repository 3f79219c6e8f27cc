"""Cases that small tables hide: many series, later bookings, missing pairs, written tables, pushed filters."""

import os
import re

import pytest
from pyspark.sql import functions as F
from demandkit.operators import profile as P
from demandkit.plans import features, forecast, history, planning, profile, sales, series
from demandkit.plans.common import dense_daily
from demandkit.session import shared_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("job", "column"), [
    (profile.top_by_quantity, "booked_ts"), (profile.top_by_selling_days, "booked_ts"), (profile.lead_time_distribution, "booked_ts"),
    (sales.sales_by_booking_date, "booked_ts"), (sales.series_slice, "item_id"), (history.cdc_state_as_of, "change_ts"),
])
def test_filters_reach_the_scan(spark, small_dir, job, column):
    pushed = [line for line in plan_of(job(spark, small_dir)).splitlines() if "PushedFilters" in line]
    assert any(f"({column}," in line or f"{column} IN" in line or f"In({column}" in line for line in pushed)


def test_online_minutes_are_not_broadcast(spark, small_dir):
    joins = [line for line in plan_of(planning.mask_offline_days(spark, small_dir)).splitlines() if "Join" in line and "service_date" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def without_later_bookings(spark, small_dir, tmp_path, cutoff):
    """The same tables, all bookings served from the cutoff on removed."""
    for name in os.listdir(small_dir):
        if name != "bookings.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    rows = spark.read.parquet(f"{small_dir}/bookings.parquet").where(F.col("service_ts") < cutoff)
    rows.write.parquet(str(tmp_path / "bookings.parquet"))
    return str(tmp_path)


def test_later_bookings_change_no_forecast(spark, small_dir, tmp_path):
    earlier = without_later_bookings(spark, small_dir, tmp_path, "2026-04-01")
    full, cut = (
        {(r["item_id"], r["service_date"]): r["forecast"] for r in forecast.global_gbt_forecast(spark, d, max_iter=1).collect()}
        for d in (small_dir, earlier)
    )
    assert full and full == pytest.approx(cut)
    assert dense_daily(spark, small_dir, before="2026-04-01").subtract(dense_daily(spark, earlier)).isEmpty()


def test_rivals_are_scored_on_shared_days(spark):
    day = "DATE '2026-01-01' + CAST(id AS INT) AS service_date"
    actual = spark.range(4).selectExpr("1L AS item_id", day, "10L AS qty")
    a = spark.range(3).selectExpr("1L AS item_id", day, "8D AS forecast")
    b = spark.range(1, 4).selectExpr("1L AS item_id", day, "IF(id = 3, NULL, 15D) AS forecast")
    rows = {r["forecast_name"]: r for r in forecast.score_on_shared_days({"a": a, "b": b}, actual).collect()}
    assert [(rows[n]["n_rows"], rows[n]["n_missing"], rows[n]["wape_micro"]) for n in "ab"] == [(2, 1, 0.2), (2, 2, 0.5)]
    none = forecast.score_on_shared_days({"a": a, "b": b}, actual.limit(0)).collect()
    assert [(r["n_rows"], r["wape_micro"]) for r in none] == [(0, None)] * 2


def test_chains_are_compared_without_trending_items(spark, small_dir):
    rows = forecast.compare_transform_chains(spark, small_dir, max_iter=1, min_prior_total=10**9).collect()
    assert {r["chain"] for r in rows} == set(forecast.CHAINS) and {r["n_rows"] for r in rows} == {0}


def test_key_report_of_an_empty_table(spark):
    assert tuple(P.duplicate_key_report(spark.range(0), ["id"]).first()) == (0, 0, False)


def test_checked_bookings_are_written_apart(spark, odd_dir):
    out = f"{shared_dir(spark)}/checked_bookings"
    for _ in range(2):  # a rerun replaces the tables
        verdicts = sales.validate_bookings(spark, odd_dir, out_dir=out)
        valid, rejected = (spark.read.parquet(f"{out}/{t}") for t in ("valid", "quarantine"))
        assert (valid.count(), rejected.count()) == (verdicts.where("is_valid").count(), verdicts.where("NOT is_valid").count())
        assert rejected.where("reason IS NULL").isEmpty() and "reason" not in valid.columns


def test_feature_codes_match_the_series_codes(spark, small_dir):
    codes = {r["item_id"]: r["code"] for r in features.encode_series(spark, small_dir).collect()}
    assert {r["item_id"]: r["code"] for r in features.assemble_features(spark, small_dir).select("item_id", "code").distinct().collect()}.items() <= codes.items()


def test_staged_tables_of_an_experiment(spark, odd_dir):
    out = f"{shared_dir(spark)}/experiment"
    dense = series.build_dataset(spark, odd_dir, out_dir=out)
    staged = {t: spark.read.parquet(f"{out}/{t}") for t in ("daily_sales", "weekly_sales", "daily_dense", "weekly_dense", "inference", "weekly_baseline")}
    assert staged["weekly_dense"].exceptAll(dense).isEmpty() and staged["weekly_baseline"].count() == dense.count()
    assert staged["weekly_sales"].agg(F.sum("qty")).first() == staged["daily_sales"].agg(F.sum("qty")).first() == staged["daily_dense"].agg(F.sum("qty")).first()
    future = staged["inference"].exceptAll(dense)
    assert future.count() == 13 * dense.select("item_id").distinct().count() and future.where("qty IS NOT NULL OR is_imputed").isEmpty()
