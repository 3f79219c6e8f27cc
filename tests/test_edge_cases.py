"""Hand-worked cases: small rows built here, with the expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.functions.dates import add_months
from demandkit.operators import availability as V
from demandkit.operators import baseline as W
from demandkit.operators import cohorts as C
from demandkit.operators import history as H
from demandkit.operators import profile as P
from demandkit.operators import sales as S
from demandkit.operators import series as G

D = dt.date
TS = dt.datetime


def series_df(spark, rows, date_col="d", value_type=T.LongType()):
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField(date_col, T.DateType()),
                           T.StructField("qty", value_type)])
    return spark.createDataFrame(rows, schema)


def test_whole_week_bounds():
    assert S.whole_week_bounds("2023-01-01", "2026-06-01") == (D(2022, 12, 26), D(2026, 6, 8))
    with pytest.raises(ValueError):
        S.whole_week_bounds("2023-01-01", "2026-06-01", as_of="2026-06-01")


def test_trending_example_is_rejected(spark):
    rows = [(1, D(2024, 1, 10), 100), (1, D(2025, 1, 10), 200), (1, D(2024, 2, 10), 900), (1, D(2025, 2, 10), 990)]
    r = C.select_trending(series_df(spark, rows), 2025, min_growth=0.3, min_prior_total=0, date_col="d").first()
    assert r.mean_growth == pytest.approx(0.55)
    assert r.weighted_growth == pytest.approx(0.19)
    assert r.selected is False


def test_low_zero_share_is_strict(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(weeks=i), 0 if i == 3 else 5) for i in range(10)]
    r = C.select_low_zero_share(series_df(spark, rows)).first()
    assert (r.zero_share, r.selected) == (0.1, False)


def test_fill_gaps_and_interpolation(spark):
    s = series_df(spark, [(1, D(2024, 1, 1), 10), (1, D(2024, 1, 4), 40)])
    filled = G.fill_gaps(s, ["item_id"], "d").orderBy("d").collect()
    assert [r.qty for r in filled] == [10, 0, 0, 40]
    assert [r.is_imputed for r in filled] == [False, True, True, False]
    interp = G.interpolate_linear(s, ["item_id"], "d").orderBy("d").collect()
    assert [r.qty for r in interp] == [10.0, 20.0, 30.0, 40.0]
    again = G.fill_gaps(G.fill_gaps(s, ["item_id"], "d").drop("is_imputed"), ["item_id"], "d")
    assert sorted(again.collect()) == sorted(G.fill_gaps(s, ["item_id"], "d").withColumn(
        "is_imputed", F.lit(False)).collect())


def test_fill_gaps_null_value_is_zero_and_flagged(spark):
    s = series_df(spark, [(1, D(2024, 1, 1), None), (1, D(2024, 1, 2), 3)])
    rows = G.fill_gaps(s, ["item_id"], "d").orderBy("d").collect()
    assert [(r.qty, r.is_imputed) for r in rows] == [(0, True), (3, False)]


def test_weekly_until_and_through(spark):
    s = series_df(spark, [(1, D(2024, 1, 1), 5)])
    assert G.fill_gaps_until(s, ["item_id"], "d", "2024-01-15").count() == 2
    assert G.fill_gaps_through(s, ["item_id"], "d", "2024-01-15").count() == 3
    late = series_df(spark, [(2, D(2024, 1, 15), 5)])
    assert G.fill_gaps_until(late, ["item_id"], "d", "2024-01-15").count() == 0


def test_trim_leading_zeros(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(weeks=i), q) for i, q in enumerate([0, 0, 3, 0, 5])]
    rows += [(2, D(2024, 1, 1), 0)]
    out = G.trim_leading_zeros(series_df(spark, rows), ["item_id"], "d").orderBy("d").collect()
    assert [r.qty for r in out] == [3, 0, 5]
    assert {r.first_nonzero for r in out} == {D(2024, 1, 15)}


def _weeks(spark, values, start=D(2022, 1, 3)):
    return series_df(spark, [(1, start + dt.timedelta(weeks=i), v) for i, v in enumerate(values)], "week_start")


def test_scaling_factor_doubles_after_a_year(spark):
    out = W.yoy_scaling_factor(_weeks(spark, [10] * 52 + [20])).orderBy("week_start").collect()
    assert all(r.ratio is None and r.factor is None for r in out[:52])
    assert out[52].ratio == pytest.approx(2.0)
    assert out[52].ratio_cap_1_5 == pytest.approx(1.5)


def test_scaling_factor_zero_prior_year_gives_cap(spark):
    out = W.yoy_scaling_factor(_weeks(spark, [0] * 52 + [5])).orderBy("week_start").collect()
    assert out[52].ratio is None and out[52].factor == 2.5 and out[52].ratio_cap_3 == 3.0


def test_recency_weights_follow_the_rule():
    weights = [w for _, _, w in W.recency_bands()]
    assert weights == [100, 50, 33, 25, 20, 17, 14, 13, 11, 10, 9, 8, 8]


def test_online_minutes_split_at_midnight(spark):
    # Made-up status log: online in the evening, a repeated update, offline next morning.
    log = spark.createDataFrame([
        (1, True, TS(2024, 1, 1, 18), TS(2024, 1, 1, 18)),
        (1, True, TS(2024, 1, 1, 20), TS(2024, 1, 1, 20)),
        (1, False, TS(2024, 1, 2, 6), TS(2024, 1, 2, 6)),
    ], "item_id long, is_online boolean, update_ts timestamp_ntz, change_ts timestamp_ntz")
    iv = V.status_intervals(log, "2024-01-03")
    assert iv.count() == 2
    out = V.daily_online_minutes(iv, log.select("item_id").distinct(), "2024-01-01", "2024-01-02").orderBy(
        "day").collect()
    assert [(r.minutes, r.share) for r in out] == [(360.0, 0.25), (360.0, 0.25)]


def test_booking_curve_example(spark):
    b = spark.createDataFrame([(1, 7, TS(2024, 6, 10, 9), TS(2024, 6, 5, 9), TS(2024, 6, 8, 9), 2)],
                              "booking_id long, item_id long, service_ts timestamp_ntz, booked_ts timestamp_ntz, "
                              "cancelled_ts timestamp_ntz, qty long")
    out = H.booking_curve(b).orderBy("lead").collect()
    assert [(r.lead, r.qty) for r in out] == [(3, 2), (4, 2), (5, 2)]


def _changes(spark, rows):
    schema = ("change_seq long, booking_id long, option_id long, service_ts timestamp_ntz, status string, qty long, "
              "price decimal(18,2), cancelled_ts timestamp_ntz, is_fraud boolean, operation string, "
              "log_ts timestamp_ntz, created_ts timestamp_ntz, change_ts timestamp_ntz, item_id long")
    return spark.createDataFrame(rows, schema)


def test_deleted_booking_is_gone_unless_deletes_are_dropped_first(spark):
    t0, t1 = TS(2025, 7, 1), TS(2025, 7, 2)
    ev = _changes(spark, [
        (1, 9, 5, TS(2025, 8, 3), "active", 2, None, None, False, "c", t0, t0, t0, 50),
        (2, 9, 5, TS(2025, 8, 3), "active", 2, None, None, False, "d", t1, t0, t1, 50),
    ])
    assert H.cdc_state_as_of(ev, D(2025, 7, 21)).count() == 0
    assert H.cdc_state_as_of(ev, D(2025, 7, 21), drop_deletes_first=True).count() == 1


def test_rescheduled_booking_counts_only_on_its_current_date(spark):
    t0, t1 = TS(2025, 3, 1, 10), TS(2025, 3, 5, 10)
    ev = _changes(spark, [
        (1, 9, 5, TS(2025, 3, 10), "active", 2, None, None, False, "c", t0, t0, t0, 50),
        (2, 9, 5, TS(2025, 3, 20), "active", 2, None, None, False, "u", t1, t0, t1, 50),
    ])
    out = H.booking_curve_from_cdc(ev, ev.select("option_id", "item_id").distinct(), "2025-01-01", "2026-01-01").collect()
    old = {r.snapshot_date for r in out if r.service_date == D(2025, 3, 10)}
    new = {r.snapshot_date for r in out if r.service_date == D(2025, 3, 20)}
    assert old == {D(2025, 3, d) for d in range(1, 5)}
    assert new == {D(2025, 3, d) for d in range(5, 20)}


def test_location_label_skips_missing_parts(spark):
    items = spark.createDataFrame([(1, 99, "tours", "boat"), (2, 1, "tours", None), (3, None, "x", None)],
                                  "item_id long, location_id long, category_1 string, category_2 string")
    locs = spark.createDataFrame([(1, " Rome ")], "location_id long, location_name string")
    out = {r.item_id: r.label for r in P.enrich_location_category(items, locs).collect()}
    assert out == {1: "boat", 2: " Rome ", 3: ""}


def test_subgroup_share_keeps_null_keys(spark):
    tours = spark.createDataFrame([(None, "a", True), (None, "a", False), (None, "a", False)],
                                  "location_id long, category_1 string, is_online boolean")
    out = {r.is_online: (r.n, r.parent_n, r.pct) for r in P.subgroup_share(tours, ["location_id", "category_1"],
                                                                           ["is_online"]).collect()}
    assert out == {True: (1, 3, 33.33), False: (2, 3, 66.67)}


def test_places_left_counts_bookable_slots_known_at_the_instant(spark):
    may, june, july = TS(2026, 5, 1), TS(2026, 6, 20), TS(2026, 7, 1)
    rows = [
        (1, TS(2026, 7, 5, 9), True, 4, False, may, None), (1, TS(2026, 7, 5, 14), True, 3, False, june, TS(2026, 7, 2)),
        (1, TS(2026, 7, 5, 9), True, 50, False, may, july),  # replaced at the instant itself
        (1, TS(2026, 7, 5, 18), False, 9, False, may, None), (1, TS(2026, 7, 5, 20), True, 7, True, may, None),
        (1, TS(2026, 7, 6, 9), False, 8, False, may, None), (2, TS(2026, 7, 5, 9), True, 6, False, TS(2026, 7, 1, 0, 1), None),
        (2, TS(2026, 6, 30, 9), True, 6, False, may, None),
    ]
    slots = spark.createDataFrame(rows, (
        "item_id long, slot_ts timestamp_ntz, is_available boolean, vacancies int, is_deletion boolean, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz"))
    found = {(r["item_id"], r["service_date"]): r["places_left"] for r in V.places_left(slots, D(2026, 7, 1), july).collect()}
    assert found == {(1, D(2026, 7, 5)): 7, (1, D(2026, 7, 6)): 0}
