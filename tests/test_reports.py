"""Each report matches its expected SQL, at sf0.01 and on the odd tables."""

import pytest
from compare import assert_same

from wattline import jobs
from wattline.operators import annual, attempts, capacity, feed, monthly, quality, reconcile, seasonality

CASES = [
    (jobs.monthly_total, monthly.MONTHLY_TOTAL_SQL),
    (jobs.monthly_by_fuel, monthly.MONTHLY_BY_FUEL_SQL),
    (jobs.by_plant_report, monthly.BY_PLANT_REPORT_SQL),
    (jobs.complex_rollup, monthly.COMPLEX_ROLLUP_SQL),
    (jobs.annual_by_fuel, annual.ANNUAL_BY_FUEL_SQL),
    (jobs.annual_by_plant, annual.ANNUAL_BY_PLANT_SQL),
    (jobs.annual_by_plant_known_capacity, annual.ANNUAL_BY_PLANT_KNOWN_CAPACITY_SQL),
    (jobs.full_years, annual.FULL_YEARS_SQL),
    (jobs.partial_years, annual.PARTIAL_YEARS_SQL),
    (jobs.latest_year_slice, annual.LATEST_YEAR_SLICE_SQL),
    (jobs.latest_year_total, annual.LATEST_YEAR_TOTAL_SQL),
    (jobs.annual_totals, annual.ANNUAL_TOTALS_SQL),
    (jobs.rank_plants, annual.RANK_PLANTS_SQL),
    (jobs.annual_by_complex, annual.ANNUAL_BY_COMPLEX_SQL),
    (jobs.run_summary, annual.RUN_SUMMARY_SQL),
    (jobs.installed_capacity, capacity.INSTALLED_CAPACITY_SQL),
    (jobs.capacity_factor, capacity.CAPACITY_FACTOR_SQL),
    (jobs.average_capacity_factor, capacity.AVERAGE_CAPACITY_FACTOR_SQL),
    (jobs.top_plant, capacity.TOP_PLANT_SQL),
    (jobs.top_fuel, capacity.TOP_FUEL_SQL),
    (jobs.fuel_share_by_year, capacity.FUEL_SHARE_BY_YEAR_SQL),
    (jobs.implausible_output, capacity.IMPLAUSIBLE_OUTPUT_SQL),
    (jobs.low_output_plants, capacity.LOW_OUTPUT_PLANTS_SQL),
    (jobs.seasonality_profile, seasonality.SEASONALITY_SQL),
    (jobs.typical_year, seasonality.TYPICAL_YEAR_SQL),
    (jobs.seasonality_matrix, seasonality.SEASONALITY_MATRIX_SQL),
    (jobs.reported_latest, reconcile.REPORTED_LATEST_SQL),
    (jobs.reconcile_figures, reconcile.RECONCILE_SQL),
    (jobs.variance_band, reconcile.VARIANCE_BAND_SQL),
    (jobs.variance_review, reconcile.VARIANCE_REVIEW_SQL),
    (jobs.stored_days, quality.STORED_DAYS_SQL),
    (jobs.pending_days, quality.PENDING_DAYS_SQL),
    (jobs.day_status, quality.DAY_STATUS_SQL),
    (jobs.completeness, quality.COMPLETENESS_SQL),
    (jobs.duplicate_readings, quality.DUPLICATE_READINGS_SQL),
    (jobs.plant_day_completeness, quality.PLANT_DAY_COMPLETENESS_SQL),
    (jobs.unknown_plant_readings, quality.UNKNOWN_PLANT_READINGS_SQL),
    (jobs.post_sale_readings, quality.POST_SALE_READINGS_SQL),
    (jobs.coverage, quality.COVERAGE_SQL),
    (jobs.raw_sample, quality.RAW_SAMPLE_SQL),
    (jobs.plant_reference, quality.PLANT_REFERENCE_SQL),
    (jobs.check_feed_schema, feed.CHECK_FEED_SCHEMA_SQL),
    (jobs.extract_plant_id, feed.EXTRACT_PLANT_ID_SQL),
    (jobs.coerce_mwh, feed.COERCE_MWH_SQL),
    (jobs.fleet_filter, feed.FLEET_FILTER_SQL),
    (jobs.normalize_feed, feed.NORMALIZE_FEED_SQL),
    (jobs.response_outcomes, attempts.RESPONSE_OUTCOMES_SQL),
    (jobs.resolve_attempts, attempts.RESOLVE_ATTEMPTS_SQL),
    (jobs.retry_backlog, attempts.RETRY_BACKLOG_SQL),
    (jobs.status_counts, attempts.STATUS_COUNTS_SQL),
    (jobs.day_batch_gaps, quality.DAY_BATCH_GAPS_SQL),
    (jobs.hourly_spikes, quality.HOURLY_SPIKES_SQL),
    (jobs.monthly_gaps, quality.MONTHLY_GAPS_SQL),
    (jobs.batch_day_status, quality.BATCH_DAY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
