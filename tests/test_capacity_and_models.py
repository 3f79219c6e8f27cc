"""Capacity at many moments, rolling ranges and models on one holdout, against single calls and brute force."""

import datetime as dt
import random
import threading

import pytest
from pyspark.sql import functions as F

from demandkit.operators import availability as V
from demandkit.operators.intervals import join_valid_at
from demandkit.operators.series import date_spine
from demandkit.plans import forecast
from demandkit.sources.tables import TABLE_SCHEMAS, read_table
from tests.compare import check

T0 = dt.datetime(2026, 1, 1)


def test_versions_at_many_moments_match_all_comparisons(spark):
    rng = random.Random(5)
    spans = [0, 1e-6, 1, 3599, 3600, 3601, 90_000, 10**6, 10**7, 10**8, 2 * 10**9, None]
    versions, moments = [], []
    for i in range(600):
        start = T0 + dt.timedelta(seconds=rng.choice([0, 3600, rng.uniform(-10**9, 10**8)]))
        length = rng.choice(spans)
        end = None if length is None else start + dt.timedelta(seconds=length)
        versions.append((rng.choice([1, 2, None]), start, end, i))
        moments.append((rng.choice([1, 2, None]), rng.choice([start, end, start - dt.timedelta(microseconds=1), T0]), i))
    v = spark.createDataFrame(versions, "k int, valid_from timestamp_ntz, valid_to timestamp_ntz, version int")
    m = spark.createDataFrame(moments, "k int, at timestamp_ntz, moment int")
    found = sorted((r["moment"], r["version"]) for r in join_valid_at(m, v, ["k"], "at").collect())
    expected = sorted((i, j) for k, t, i in moments for q, a, b, j in versions
                      if k is not None and k == q and t is not None and a <= t and (b is None or t < b))
    assert len(expected) > 1000 and found == expected


def test_probes_agree_with_single_calls(spark, odd_dir):
    slots = read_table(spark, odd_dir, "slot_history")
    dates = [dt.date(2026, 4, 11), dt.date(2026, 7, 15)]
    instants = [dt.datetime(2026, 3, 30, 8), dt.datetime(2026, 6, 17, 12)]
    items = [r["item_id"] for r in slots.select("item_id").distinct().collect()]
    probes = spark.createDataFrame([(i, d, t) for i in items for d in dates for t in instants], "item_id long, service_date date, instant timestamp_ntz")
    found = V.capacity_at(slots, probes).drop("service_date", "instant")
    single = [V.capacity_as_of(slots, d, t) for d in dates for t in instants]
    expected = [r for df in single for r in df.select(*found.columns).collect()]
    assert expected and sorted(map(str, found.collect())) == sorted(map(str, expected))
    plan = V.capacity_at(slots, probes)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_date_spine(spark):
    days = [r["date"] for r in date_spine(spark, "2026-02-27", "2026-03-02").collect()]
    assert days == [dt.date(2026, 2, 27), dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    assert [r["w"] for r in date_spine(spark, "2026-03-04", "2026-03-16", 7, "w").collect()] == [dt.date(2026, 3, d) for d in (2, 9, 16)]
    assert date_spine(spark, "2026-03-04", "2026-03-03").count() == 0


def test_tree_and_seasonal_model_share_the_scored_days(spark, small_dir):
    scores = forecast.tree_seasonal_holdout(spark, small_dir, max_iter=2).cache()
    assert not check(scores.where("model = 'seasonal'"), small_dir, forecast.TREE_SEASONAL_HOLDOUT_SQL)
    days = {m: {(r["item_id"], r["n_days"], r["actual_total"]) for r in scores.where(F.col("model") == m).collect()} for m in ("tree", "seasonal")}
    assert days["tree"] and days["tree"] == days["seasonal"]


def test_any_model_can_be_held_out(spark, small_dir):
    def flat(history, start, horizon):
        """One ticket a day for every item."""
        assert history.where(F.col("service_date") >= F.lit(start)).isEmpty()
        days = F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), horizon - 1)))
        return history.select("item_id").distinct().select("item_id", days.alias("service_date"), F.lit(1).alias("forecast"))

    for r in forecast.holdout_evaluate(spark, small_dir, model=flat).collect():
        assert 0 < r["n_days"] <= 90 and r["bias"] in (None, pytest.approx((r["n_days"] - r["actual_total"]) / (r["actual_total"] or 1)))


def panel_dir(spark, path):
    """Bookings made up for the test: all items sell every second day; two triple their sales from 2024 to 2025."""
    rows = []
    for item, growth in ((1, 3), (2, 3), (3, 1)):
        for day in range(0, 1280, 2):
            when = dt.datetime(2023, 1, 1, 10) + dt.timedelta(days=day)
            rows.append((item * 10_000 + day, item, item, when, when - dt.timedelta(days=3), None, 20 * (growth if when.year > 2024 else 1), None, 1, False, when))
    spark.createDataFrame(rows, TABLE_SCHEMAS["bookings"]).write.parquet(f"{path}/bookings.parquet")
    spark.createDataFrame([(1, "active")], TABLE_SCHEMAS["statuses"]).write.parquet(f"{path}/statuses.parquet")
    archive = [(dt.date(2026, 4, 1), dt.date(2026, 4, 1) + dt.timedelta(days=d), i, 1.0, 60.0, None) for i in (1, 3) for d in range(90)]
    spark.createDataFrame(archive, TABLE_SCHEMAS["forecast_archive"]).write.parquet(f"{path}/forecast_archive.parquet")
    return str(path)


def test_chains_are_scored_on_days_without_sales(spark, tmp_path):
    rows = forecast.compare_transform_chains(spark, panel_dir(spark, tmp_path), max_iter=2).collect()
    assert {r["chain"] for r in rows} == set(forecast.CHAINS)
    # Both growing items, all 90 days; half of them have no sales.
    assert {(r["n_rows"] + r["n_missing"], r["n_series"]) for r in rows} == {(180, 2)}
    assert all(r["wape_micro"] > 0 for r in rows)


def test_chains_are_trained_at_the_same_time(spark, tmp_path, monkeypatch):
    together = threading.Barrier(len(forecast.CHAINS), timeout=60)

    def ten_tickets(dense, *args, steps):
        together.wait()
        return dense.select("item_id", F.lit(dt.date(2026, 4, 1)).alias("service_date"), F.lit(10.0).alias("forecast")).distinct()

    monkeypatch.setattr(forecast, "gbt_forecast", ten_tickets)
    rows = forecast.compare_transform_chains(spark, panel_dir(spark, tmp_path)).collect()
    assert {(r["chain"], r["n_rows"]) for r in rows} == {(name, 2) for name in forecast.CHAINS}


def test_benchmark_scores_the_archive_on_booked_tickets(spark, tmp_path):
    folder = panel_dir(spark, tmp_path)
    rows = {r["forecast_name"]: r for r in forecast.regular_forecast_benchmark(spark, folder, max_iter=2).collect()}
    regular = [r["item_id"] for r in spark.read.parquet(f"{folder}/forecast_archive.parquet").select("item_id").distinct().collect()]
    assert rows["archive"]["n_rows"] == rows["model"]["n_rows"] == 90 * len(regular)
    # On 45 of 90 days item 1 sells 60 tickets and item 3 sells 20; the archive says 60 on every day.
    assert rows["archive"]["wape_micro"] == pytest.approx((45 * 60 + 45 * 40 + 45 * 60) / (45 * 80))
