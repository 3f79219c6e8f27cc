"""Jobs on tables and views of the catalog instead of a folder."""

import pytest

from demandkit.plans import availability, profile, sales, series
from demandkit.sources.tables import TABLE_SCHEMAS, Catalog, read_table
from tests.compare import check


@pytest.fixture
def views(spark, odd_dir):
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").createOrReplaceTempView(name)
    yield Catalog()
    for name in TABLE_SCHEMAS:
        spark.catalog.dropTempView(name)


@pytest.mark.parametrize(("job", "sql"), [
    (sales.read_dataset_job, sales.READ_DATASET_SQL), (sales.daily_sales, sales.DAILY_SALES_SQL),
    (series.weekly_baseline_accuracy, series.WEEKLY_BASELINE_ACCURACY_SQL), (availability.sold_out_days, availability.SOLD_OUT_DAYS_SQL),
])
def test_jobs_run_on_temporary_views(spark, odd_dir, views, job, sql):
    assert not check(job(spark, views), odd_dir, sql)


def test_views_are_checked_against_the_declared_schema(spark, views):
    spark.table("statuses").drop("status_name").createOrReplaceTempView("statuses")
    with pytest.raises(ValueError, match="missing.*status_name"):
        read_table(spark, views, "statuses")
    spark.sql("SELECT 1D AS status_id, 'active' AS status_name").createOrReplaceTempView("statuses")
    with pytest.raises(ValueError, match="unexpected types"):
        read_table(spark, views, "statuses")


def test_profile_is_stored_and_replaced(spark, views):
    rows = profile.tour_profile(spark, views)
    assert sorted(rows.collect()) == sorted(spark.table("tour_profile").collect())
    spark.table("tours").limit(3).createOrReplaceTempView("tours")
    profile.tour_profile(spark, views)
    assert spark.table("tour_profile").count() == 3
    spark.sql("DROP TABLE tour_profile")
