"""Streams over changes made up for the tests: empty tables, restarts, replays and compaction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandkit.plans import streams
from demandkit.session import new_run_dir
from demandkit.sources.tables import TABLE_SCHEMAS, Catalog
from demandkit.streaming import batches, booking_state, daily_sales, page_views
from tests.compare import check

DAY = dt.datetime(2026, 5, 1, 9)


@pytest.fixture
def run_dir(spark):
    return new_run_dir(spark, "test_streams")


def view(view_id, item_id, days=0):
    return (view_id, item_id, DAY + dt.timedelta(days=days), 1, "phone", "en")


def change(seq, booking, status="active", operation="u", option=7, days=0, qty=2):
    return (seq, booking, option, DAY + dt.timedelta(days=days), status, qty, None, None, False, operation, DAY, DAY, DAY)


def add_file(spark, folder, table, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_views_of_an_empty_table(spark, run_dir):
    add_file(spark, f"{run_dir}/in", "page_views", [])
    assert page_views.run_page_view_counts(spark, f"{run_dir}/in", f"{run_dir}/table", f"{run_dir}/ckpt").count() == 0


def test_first_views_without_a_tour(spark, run_dir):
    source, table, ckpt = (f"{run_dir}/{d}" for d in ("in", "table", "ckpt"))
    add_file(spark, source, "page_views", [view(1, None)])
    assert page_views.run_page_view_counts(spark, source, table, ckpt).count() == 0
    for rows in ([view(2, 5), view(2, 5), view(3, 5, 40)], [view(2, 5), view(4, 5)]):  # restarts; view 2 comes again
        add_file(spark, source, "page_views", rows)
        counts = page_views.run_page_view_counts(spark, source, table, ckpt)
    assert sorted(r["views"] for r in counts.collect()) == [1, 2]


STEPS = [
    [change(1, 1, operation="c"), change(2, 2, operation="c", qty=None), change(3, 3, operation="c", option=99)],
    [change(5, 1, days=1), change(4, 1, qty=50), change(6, 2, status="cancelled")],  # moved, an older event late, cancelled
    [change(8, 3, operation="d", option=99), change(6, 2, status="cancelled")],  # deleted, an event delivered twice
    [change(7, 3, option=99)],  # arrives after the deletion
]
SERIES = [{(7, 0): (2, 2), (None, 0): (1, 2)}, {(7, 1): (1, 2), (None, 0): (1, 2)}, {(7, 1): (1, 2)}, {(7, 1): (1, 2)}]


def test_series_and_state_follow_each_change(spark, run_dir, monkeypatch):
    monkeypatch.setattr(booking_state, "COPY_EVERY", 2)
    options = spark.createDataFrame([(7, 7)], "option_id long, item_id long")
    for rows, expected in zip(STEPS, SERIES):
        add_file(spark, f"{run_dir}/in", "booking_changes", rows)
        found = daily_sales.run_daily_sales(spark, f"{run_dir}/in", options, f"{run_dir}/table", f"{run_dir}/ckpt").collect()
        assert {(r["item_id"], (r["service_date"] - DAY.date()).days): (r["bookings"], r["qty"]) for r in found} == expected
    assert booking_state.current_state(spark, f"{run_dir}/table").count() == 2


def test_compacted_state_has_one_row_per_booking(spark, run_dir):
    table = f"{run_dir}/table"
    for rows in STEPS[:3]:
        add_file(spark, f"{run_dir}/in", "booking_changes", rows)
        state = booking_state.run_booking_state(spark, f"{run_dir}/in", table, f"{run_dir}/ckpt")
    last = batches.last_copy(spark, table)
    stored = spark.read.parquet(f"{table}/bookings/copy={last}")
    assert sorted(r["booking_id"] for r in stored.collect()) == [1, 2] == sorted(r["booking_id"] for r in state.collect())
    # A copy that was interrupted before it was recorded is not read, and is replaced by the next one.
    stored.limit(1).write.parquet(f"{table}/bookings/copy={last + 1}")
    assert booking_state.current_state(spark, table).count() == 2


def test_many_batches_match_sql(spark, odd_dir, run_dir):
    changes = spark.read.parquet(f"{odd_dir}/booking_changes.parquet").repartition(5, F.rand(3))
    changes.write.parquet(f"{run_dir}/in")
    options = spark.read.parquet(f"{odd_dir}/tour_options.parquet")
    series = daily_sales.run_daily_sales(spark, f"{run_dir}/in", options, f"{run_dir}/table", f"{run_dir}/ckpt", max_files_per_trigger=1)
    assert not check(series, odd_dir, streams.STREAM_DAILY_SALES_SQL)
    assert not check(booking_state.current_state(spark, f"{run_dir}/table"), odd_dir, streams.STREAM_BOOKING_STATE_SQL)


def test_stream_from_a_catalog_table(spark, odd_dir):
    spark.read.parquet(f"{odd_dir}/booking_changes.parquet").write.mode("overwrite").saveAsTable("booking_changes")
    assert not check(streams.stream_booking_state(spark, Catalog("default")), odd_dir, streams.STREAM_BOOKING_STATE_SQL)
    spark.sql("DROP TABLE booking_changes")
