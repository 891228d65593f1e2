"""Write-side jobs: each matches its expected SQL, and re-running changes nothing."""

import re

import pytest
from compare import assert_same

from wattline import jobs
from wattline.operators import annual, capacity, catalog, feed, metadata, seasonality
from wattline.plans import backfill

CASES = [
    (jobs.annual_matrix, annual.ANNUAL_MATRIX_SQL),
    (jobs.headline_metrics, capacity.HEADLINE_METRICS_SQL),
    (jobs.align_seasonality, seasonality.ALIGN_SEASONALITY_SQL),
    (jobs.heat_scale, seasonality.HEAT_SCALE_SQL),
    (jobs.dataset_metadata, metadata.DATASET_METADATA_SQL),
    (jobs.plant_candidates, catalog.PLANT_CANDIDATES_SQL),
    (jobs.feed_rejects, feed.FEED_REJECTS_SQL),
    (jobs.append_readings, backfill.APPEND_READINGS_SQL),
    (jobs.backfill_ingest, backfill.BACKFILL_INGEST_SQL),
    (jobs.upsert_store_days, backfill.UPSERT_STORE_DAYS_SQL),
    (jobs.incremental_monthly_refresh, backfill.INCREMENTAL_MONTHLY_REFRESH_SQL),
    (jobs.ingest_and_report, backfill.INGEST_AND_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_factor_matrix_equals_factors(spark, medium):
    factors = {(r.plant_id, r.year): r.factor for r in jobs.capacity_factor(spark, medium).collect()}
    averages = {r.plant_id: r.avg_factor for r in jobs.average_capacity_factor(spark, medium).collect()}
    matrix = jobs.capacity_factor_matrix(spark, medium)
    years = sorted({y for _, y in factors})
    assert matrix.columns == ["plant_id", "plant_name", *[f"factor_{y}" for y in years], "avg_factor"]
    for row in matrix.collect():
        assert [row[f"factor_{y}"] for y in years] == [factors[(row.plant_id, y)] for y in years]
        assert row.avg_factor == averages[row.plant_id]


def test_problem_days_are_the_non_ok_verdicts(spark, medium):
    verdicts = {(r.fleet_id, r.request_date): r.status for r in jobs.resolve_attempts(spark, medium).collect()}
    problems = jobs.problem_days(spark, medium).collect()
    assert {(r.fleet_id, r.day): r.status for r in problems} == {k: v for k, v in verdicts.items() if v != "ok"}
    for r in problems:
        assert r.detail
        if r.status == "partial_day":
            # The wording is free, but it names the rows kept and the rows a whole day would have.
            assert len(re.findall(r"[0-9]+", r.detail)) == 2


def test_report_counts_equal_the_queries(spark, small):
    counts = {r.report: r.rows for r in jobs.publish_reports(spark, small).collect()}
    assert counts == {
        "monthly": jobs.monthly_by_plant(spark, small).count(),
        "summary": jobs.monthly_total(spark, small).count(),
        "by_plant": jobs.by_plant_report(spark, small).count(),
        "wide": jobs.monthly_wide(spark, small).count(),
        "by_fuel": jobs.monthly_by_fuel(spark, small).count(),
        "sample": jobs.raw_sample(spark, small).count(),
        "validation": jobs.variance_band(spark, small).count(),
        "metadata": jobs.dataset_metadata(spark, small).count(),
        "plant_reference": jobs.plant_reference(spark, small).count(),
    }
    dashboard = {r.report: r.rows for r in jobs.dashboard_refresh(spark, small).collect()}
    assert dashboard == {
        "headline": jobs.headline_metrics(spark, small).count(),
        "annual_matrix": jobs.annual_matrix(spark, small).count(),
        "annual_totals": jobs.annual_totals(spark, small).count(),
        "capacity_factors": jobs.capacity_factor(spark, small).count(),
        "seasonality": jobs.align_seasonality(spark, small).count(),
        "heat": jobs.heat_scale(spark, small).count(),
    }
