"""Forecasts for planners: choice of the method, young tours, and what must not change them. Bookings are made up."""

import datetime as dt

from pyspark.sql import functions as F
from demandkit.plans.planning import new_tour_forecast, publish_best_daily_forecast, publish_weekly_forecast
from demandkit.sources.tables import read_table

START = dt.date(2026, 6, 1)


def test_later_bookings_change_nothing_and_reruns_replace(spark, small_dir, tmp_path):
    def known(until):
        bookings = read_table(spark, small_dir, "bookings").where(F.col("service_ts") < F.lit(until))
        folder = str(tmp_path / until)
        bookings.write.parquet(f"{folder}/bookings.parquet")
        for name in ("statuses", "tours"):
            read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
        return folder

    out = str(tmp_path / "published")
    want = sorted(map(str, publish_best_daily_forecast(spark, small_dir, out_dir=out).collect()))
    assert want == sorted(map(str, publish_best_daily_forecast(spark, known("2026-06-01"), out_dir=out).collect()))
    young = sorted(map(str, new_tour_forecast(spark, small_dir).collect()))
    assert young == sorted(map(str, new_tour_forecast(spark, known("2026-06-08")).collect()))


def test_young_and_yearly_forecasts_cover_every_tour_once(spark, small_dir):
    keys = ["item_id", "week_start"]
    weekly = publish_weekly_forecast(spark, small_dir)
    young = new_tour_forecast(spark, small_dir).select(*keys)
    both = weekly.where(F.col("qty_last_year").isNotNull()).select(*keys).unionAll(young)
    assert sorted(both.collect()) == sorted(weekly.select(*keys).collect())
