"""Laws of jobs whose output is not fixed row by row, round trips, streams and plan shape."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandkit.operators import cohorts as C
from demandkit.plans import cohorts, common, forecast, sales, streams
from demandkit.session import new_run_dir
from demandkit.sources.tables import TABLE_SCHEMAS, read_dataset
from demandkit.streaming import booking_state, page_views
from tests.compare import check


def test_sample_is_exact_whole_and_repeatable(spark, odd_dir):
    daily = common.daily(spark, odd_dir)
    n_items = daily.select("item_id").distinct().count()
    for n in (3, n_items + 5):
        s1 = C.sample_series(daily, n, 42)
        chosen = {r.item_id for r in s1.select("item_id").distinct().collect()}
        assert len(chosen) == min(n, n_items)
        whole = daily.where(F.col("item_id").isin(list(chosen)))
        assert sorted(s1.collect()) == sorted(whole.collect())
        s2 = C.sample_series(daily.repartition(7), n, 42)
        assert chosen == {r.item_id for r in s2.select("item_id").distinct().collect()}


def test_daily_sums_to_weekly_and_options(spark, odd_dir):
    daily = sales.daily_sales(spark, odd_dir)
    weekly = sales.weekly_sales(spark, odd_dir)
    rolled = daily.groupBy("item_id", F.trunc("service_date", "week").alias("week_start")).agg(F.sum("qty").alias("qty"))
    assert sorted(rolled.collect()) == sorted(weekly.collect())
    opt = sales.option_daily_sales(spark, odd_dir).groupBy("item_id", "service_date").agg(F.sum("qty").alias("qty"))
    assert sorted(opt.collect()) == sorted(daily.collect())


def test_write_refuses_existing_path_unless_overwrite(spark, odd_dir):
    out = new_run_dir(spark, "test_write")
    first = sales.write_parquet(spark, odd_dir, out_dir=out)
    n = first.count()
    with pytest.raises(Exception):
        sales.write_parquet(spark, odd_dir, out_dir=out)
    again = sales.write_parquet(spark, odd_dir, out_dir=out, overwrite=True)
    assert again.count() == n


def test_csv_export_has_one_header_and_no_index(spark, odd_dir):
    out = new_run_dir(spark, "test_csv")
    df = sales.export_csv(spark, odd_dir, out_dir=out)
    files = glob.glob(os.path.join(out.replace("file:", ""), "series", "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "item_id,service_date,qty"
    assert len(lines) == df.count() + 1


def test_declared_schema_rejects_missing_column(spark, odd_dir):
    tmp = tempfile.mkdtemp(prefix="demandkit-schema-")
    table = pq.read_table(os.path.join(odd_dir, "bookings.parquet")).drop(["qty"])
    pq.write_table(table, os.path.join(tmp, "bookings.parquet"))
    with pytest.raises(ValueError, match="missing"):
        read_dataset(spark, os.path.join(tmp, "bookings.parquet"), TABLE_SCHEMAS["bookings"])
    shutil.rmtree(tmp)


def _split_files(src: str, parts: int, reverse: bool = False) -> str:
    """Copy a table into several files (optionally in reverse order) to drive a stream."""
    folder = tempfile.mkdtemp(prefix="demandkit-stream-")
    table = pq.read_table(src)
    n = table.num_rows
    idx = list(range(parts))
    for i in (reversed(idx) if reverse else idx):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(folder, f"part-{(parts - i if reverse else i):03d}.parquet"))
    return folder


def test_booking_state_survives_restart_and_ignores_batching(spark, odd_dir):
    src = _split_files(os.path.join(odd_dir, "booking_changes.parquet"), 4, reverse=True)
    run = new_run_dir(spark, "test_booking_state")
    q = booking_state.start_booking_state(spark, src + "/part-00[01]*", f"{run}/table", f"{run}/ckpt",
                                          max_files_per_trigger=1)
    q.awaitTermination()
    # Restart on the same checkpoint with all files visible: only new files are read.
    state = booking_state.run_booking_state(spark, src, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    problems = check(state, odd_dir, streams.STREAM_BOOKING_STATE_SQL)
    assert not problems, problems
    shutil.rmtree(src)


def test_page_view_counts_survive_restart(spark, odd_dir):
    src = _split_files(os.path.join(odd_dir, "page_views.parquet"), 3)
    run = new_run_dir(spark, "test_page_views")
    page_views.run_page_view_counts(spark, src + "/part-000*", f"{run}/table", f"{run}/ckpt")
    counts = page_views.run_page_view_counts(spark, src, f"{run}/table", f"{run}/ckpt", max_files_per_trigger=1)
    problems = check(counts, odd_dir, streams.STREAM_PAGE_VIEW_COUNTS_SQL)
    assert not problems, problems
    shutil.rmtree(src)


def test_tree_forecast_rows_and_no_leakage(spark, small_dir):
    dense = common.dense_daily(spark, small_dir)
    cutoff = dt.date(2026, 4, 1)
    # Few rounds keep the test short; the laws do not depend on the round count.
    fc = forecast.gbt_forecast(dense, cutoff, 90, max_iter=3).collect()
    assert fc and all(r.forecast is not None for r in fc)
    per_item = {}
    for r in fc:
        per_item.setdefault(r.item_id, set()).add(r.service_date)
    assert all(days == {cutoff + dt.timedelta(days=i) for i in range(90)} for days in per_item.values())
    changed = dense.withColumn("qty", F.when(F.col("service_date") >= F.lit(cutoff), F.col("qty") * 7 + 3)
                               .otherwise(F.col("qty")))
    fc2 = forecast.gbt_forecast(changed, cutoff, 90, max_iter=3).collect()
    key = lambda r: (r.item_id, r.service_date)
    assert [(key(r), round(r.forecast, 9)) for r in sorted(fc, key=key)] == \
        [(key(r), round(r.forecast, 9)) for r in sorted(fc2, key=key)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir):
    for job in (sales.daily_sales, cohorts.select_regular, forecast.holdout_evaluate):
        text = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_date_range_reaches_the_scan(spark, small_dir):
    text = _plan(common.daily(spark, small_dir, "2024-01-01", "2025-01-01"))
    assert "PushedFilters" in text and "service_ts" in text.split("PushedFilters")[1][:400]
