"""Every job with a plain-SQL statement of its result is compared with DuckDB.

The odd tables carry NULLs, repeated rows and repeated keys; the smallest
regular tables are run as well for a subset.
"""

import pytest

from demandkit.plans import (
    archive,
    availability,
    cohorts,
    features,
    forecast,
    history,
    metrics,
    planning,
    profile,
    sales,
    series,
    streams,
)
from tests.compare import check

CASES = [
    (sales.read_dataset_job, sales.READ_DATASET_SQL, False),
    (sales.sales_extract, sales.SALES_EXTRACT_SQL, False),
    (sales.booked_before_service, sales.BOOKED_BEFORE_SERVICE_SQL, False),
    (sales.whole_weeks, sales.WHOLE_WEEKS_SQL, False),
    (sales.option_daily_sales, sales.OPTION_DAILY_SALES_SQL, False),
    (sales.daily_sales, sales.DAILY_SALES_SQL, False),
    (sales.weekly_sales, sales.WEEKLY_SALES_SQL, False),
    (sales.daily_booking_counts, sales.DAILY_BOOKING_COUNTS_SQL, False),
    (sales.sales_by_booking_date, sales.SALES_BY_BOOKING_DATE_SQL, False),
    (sales.series_slice, sales.SERIES_SLICE_SQL, True),
    (sales.validate_bookings, sales.VALIDATE_BOOKINGS_SQL, False),
    (sales.write_parquet, sales.DAILY_SALES_SQL, False),
    (sales.export_csv, sales.EXPORT_CSV_SQL, False),
    (series.fill_gaps, series.FILL_GAPS_SQL, False),
    (series.fill_gaps_until, series.FILL_GAPS_UNTIL_SQL, False),
    (series.fill_gaps_through, series.FILL_GAPS_THROUGH_SQL, False),
    (series.fill_grid, series.FILL_GRID_SQL, False),
    (series.detect_gaps, series.DETECT_GAPS_SQL, False),
    (series.trim_leading_zeros, series.TRIM_LEADING_ZEROS_SQL, False),
    (series.interpolate_linear, series.INTERPOLATE_LINEAR_SQL, False),
    (series.describe_series, series.DESCRIBE_SERIES_SQL, False),
    (series.build_dataset, series.BUILD_DATASET_SQL, False),
    (series.yoy_scaling_factor, series.YOY_SCALING_FACTOR_SQL, False),
    (series.yoy_scaling_factor_multi, series.YOY_SCALING_FACTOR_MULTI_SQL, False),
    (series.growth_scaled_forecast, series.GROWTH_SCALED_FORECAST_SQL, False),
    (series.weekly_baseline_accuracy, series.WEEKLY_BASELINE_ACCURACY_SQL, False),
    (series.growth_forecast_accuracy_by_horizon, series.GROWTH_FORECAST_ACCURACY_BY_HORIZON_SQL, False),
    (cohorts.select_regular, cohorts.SELECT_REGULAR_SQL, False),
    (cohorts.select_by_daily_rate, cohorts.SELECT_BY_DAILY_RATE_SQL, False),
    (cohorts.select_trending, cohorts.SELECT_TRENDING_SQL, False),
    (cohorts.select_low_zero_share, cohorts.SELECT_LOW_ZERO_SHARE_SQL, False),
    (cohorts.select_complete_series, cohorts.SELECT_COMPLETE_SERIES_SQL, False),
    (cohorts.restrict_to_cohort, cohorts.RESTRICT_TO_COHORT_SQL, False),
    (cohorts.cohort_share, cohorts.COHORT_SHARE_SQL, False),
    (profile.page_view_conversion, profile.PAGE_VIEW_CONVERSION_SQL, False),
    (profile.tickets_kept_by_lead_time, profile.TICKETS_KEPT_BY_LEAD_TIME_SQL, False),
    (profile.page_view_counts, profile.PAGE_VIEW_COUNTS_SQL, False),
    (profile.duplicate_key_report, profile.DUPLICATE_KEY_REPORT_SQL, False),
    (profile.group_count, profile.GROUP_COUNT_SQL, True),
    (profile.group_count_share, profile.GROUP_COUNT_SHARE_SQL, False),
    (profile.group_sum_share, profile.GROUP_SUM_SHARE_SQL, False),
    (profile.subgroup_share, profile.SUBGROUP_SHARE_SQL, False),
    (profile.top_by_quantity, profile.TOP_BY_QUANTITY_SQL, False),
    (profile.top_with_options, profile.TOP_WITH_OPTIONS_SQL, False),
    (profile.top_by_selling_days, profile.TOP_BY_SELLING_DAYS_SQL, False),
    (profile.latest_change_days, profile.LATEST_CHANGE_DAYS_SQL, True),
    (profile.enrich_location_category, profile.ENRICH_LOCATION_CATEGORY_SQL, False),
    (profile.lead_time_distribution, profile.LEAD_TIME_DISTRIBUTION_SQL, False),
    (archive.forecast_snapshot, archive.FORECAST_SNAPSHOT_SQL, False),
    (archive.snapshot_dates, archive.SNAPSHOT_DATES_SQL, True),
    (archive.monthly_snapshots, archive.MONTHLY_SNAPSHOTS_SQL, False),
    (archive.forecast_snapshots, archive.FORECAST_SNAPSHOTS_SQL, False),
    (archive.align_forecasts, archive.ALIGN_FORECASTS_SQL, False),
    (archive.reconcile_actuals, archive.RECONCILE_ACTUALS_SQL, False),
    (archive.forecast_coverage, archive.FORECAST_COVERAGE_SQL, False),
    (archive.archive_accuracy_by_snapshot, archive.ARCHIVE_ACCURACY_BY_SNAPSHOT_SQL, False),
    (availability.status_intervals, availability.STATUS_INTERVALS_SQL, False),
    (availability.daily_online_minutes, availability.DAILY_ONLINE_MINUTES_SQL, False),
    (availability.active_calendar, availability.ACTIVE_CALENDAR_SQL, False),
    (availability.daily_active_share, availability.DAILY_ACTIVE_SHARE_SQL, False),
    (availability.lifetime_daily_seconds, availability.LIFETIME_DAILY_SECONDS_SQL, False),
    (availability.scd2_daily_seconds, availability.SCD2_DAILY_SECONDS_SQL, False),
    (availability.partial_availability, availability.PARTIAL_AVAILABILITY_SQL, False),
    (availability.capacity_as_of, availability.CAPACITY_AS_OF_SQL, False),
    (availability.capacity_during_day, availability.CAPACITY_DURING_DAY_SQL, False),
    (availability.capacity_when_booked, availability.CAPACITY_WHEN_BOOKED_SQL, False),
    (availability.sold_out_days, availability.SOLD_OUT_DAYS_SQL, False),
    (history.open_bookings_as_of, history.OPEN_BOOKINGS_AS_OF_SQL, False),
    (history.on_the_books, history.ON_THE_BOOKS_SQL, False),
    (history.booking_curve, history.BOOKING_CURVE_SQL, False),
    (history.booking_curve_from_requests, history.BOOKING_CURVE_FROM_REQUESTS_SQL, False),
    (history.booking_curve_from_cdc, history.BOOKING_CURVE_FROM_CDC_SQL, False),
    (history.cdc_state_as_of, history.CDC_STATE_AS_OF_SQL, False),
    (history.as_of_audit, history.AS_OF_AUDIT_SQL, False),
    (metrics.null_pair_report, metrics.NULL_PAIR_REPORT_SQL, False),
    (metrics.micro_metrics, metrics.MICRO_METRICS_SQL, False),
    (metrics.series_metrics, metrics.SERIES_METRICS_SQL, False),
    (metrics.macro_metrics, metrics.MACRO_METRICS_SQL, False),
    (metrics.metrics_by_period, metrics.METRICS_BY_PERIOD_SQL, False),
    (metrics.compare_forecasts, metrics.COMPARE_FORECASTS_SQL, False),
    (features.calendar_features, features.CALENDAR_FEATURES_SQL, False),
    (features.quarter_flags, features.QUARTER_FLAGS_SQL, False),
    (features.date_flags, features.DATE_FLAGS_SQL, False),
    (features.lag_features, features.LAG_FEATURES_SQL, False),
    (features.rolling_mean, features.ROLLING_MEAN_SQL, False),
    (features.rolling_range, features.ROLLING_RANGE_SQL, False),
    (features.encode_series, features.ENCODE_SERIES_SQL, False),
    (features.assemble_features, features.ASSEMBLE_FEATURES_SQL, False),
    (features.log_transform, features.LOG_TRANSFORM_SQL, False),
    (features.standardize, features.STANDARDIZE_SQL, False),
    (features.detrend_linear, features.DETREND_LINEAR_SQL, False),
    (features.detrend_log, features.DETREND_LOG_SQL, False),
    (forecast.split_by_date, forecast.SPLIT_BY_DATE_SQL, False),
    (forecast.split_last_horizon, forecast.SPLIT_LAST_HORIZON_SQL, False),
    (forecast.naive_same_date, forecast.NAIVE_SAME_DATE_SQL, False),
    (forecast.naive_same_weekday, forecast.NAIVE_SAME_WEEKDAY_SQL, False),
    (forecast.seasonal_moving_average, forecast.SEASONAL_MOVING_AVERAGE_SQL, False),
    (forecast.holdout_evaluate, forecast.HOLDOUT_EVALUATE_SQL, False),
    (planning.publish_weekly_forecast, planning.PUBLISH_WEEKLY_FORECAST_SQL, False),
    (planning.publish_best_daily_forecast, planning.PUBLISH_BEST_DAILY_FORECAST_SQL, False),
    (planning.new_tour_forecast, planning.NEW_TOUR_FORECAST_SQL, False),
    (planning.pickup_forecast, planning.PICKUP_FORECAST_SQL, False),
    (planning.capacity_shortfall, planning.CAPACITY_SHORTFALL_SQL, False),
    (planning.mask_offline_days, planning.MASK_OFFLINE_DAYS_SQL, False),
    (planning.location_category_demand, planning.LOCATION_CATEGORY_DEMAND_SQL, False),
    (streams.stream_booking_state, streams.STREAM_BOOKING_STATE_SQL, False),
    (streams.stream_daily_sales, streams.STREAM_DAILY_SALES_SQL, False),
    (streams.stream_page_view_counts, streams.STREAM_PAGE_VIEW_COUNTS_SQL, False),
]

SMALL_SUBSET = {"weekly_baseline_accuracy", "yoy_scaling_factor", "booking_curve_from_cdc", "daily_online_minutes",
                "select_regular", "assemble_features", "as_of_audit", "top_with_options", "publish_weekly_forecast", "pickup_forecast",
                "publish_best_daily_forecast", "new_tour_forecast", "capacity_shortfall", "mask_offline_days", "location_category_demand"}


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql, ordered):
    problems = check(job(spark, odd_dir), odd_dir, sql, ordered=ordered)
    assert not problems, problems


@pytest.mark.parametrize("job,sql,ordered", [c for c in CASES if c[0].__name__ in SMALL_SUBSET],
                         ids=[c[0].__name__ for c in CASES if c[0].__name__ in SMALL_SUBSET])
def test_job_matches_sql_on_small_tables(spark, small_dir, job, sql, ordered):
    problems = check(job(spark, small_dir), small_dir, sql, ordered=ordered)
    assert not problems, problems
