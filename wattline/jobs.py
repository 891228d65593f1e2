"""Runnable jobs: each binds operators to the Parquet tables of one folder.

Every job takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected.  ``folder`` holds ``<table>.parquet`` for the tables in
:mod:`wattline.schemas`.  Defaults of the run parameters (the backfill window,
thresholds, report sizes) are module constants so a deployment can change
them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import (annual, attempts, capacity, catalog, cleaning, feed, hours, mart, metadata, monthly,
                                outlook, plant_matching, profiles, quality, reconcile, renumbering, revisions, run_changes,
                                seasonality, service_life)
from wattline.plans import backfill as backfills, history, incremental, recovery, reports, runs
from wattline.session import scratch_path
from wattline.sources import store as stores
from wattline.sources.store import DayStore
from wattline.sources.tables import Tables

# Run parameters of the backfill window and the quality checks.
BACKFILL_START = "2025-09-01"
AS_OF = "2026-01-19"
THRESHOLD = 0.8
MAX_ATTEMPTS = 3
RETRY_LIMIT = 5
SAMPLE_ROWS = 50_000
LOW_FACTOR = 5
SEARCH_KEYWORDS = ["Meltem"]
SPIKE_LIMIT = 2
OUTAGE_HOURS = 24
MATRIX_YEARS = list(range(2019, 2026))


def _mart(t: Tables) -> DataFrame:
    return mart.monthly_by_plant(t.meter_readings, t.plant_units)


def _stored_mart(t: Tables) -> DataFrame:
    """The mart written once, for reports that read it several times."""
    return reports.write_mart(t.meter_readings, t.plant_units, scratch_path(t.spark, "mart"))


# The monthly mart and its inputs.

def monthly_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(Tables(spark, folder))


def owned_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mart.owned_readings(t.meter_readings, t.plant_units)


def attach_plants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mart.attach_plants(t.meter_readings, t.plant_units)


def calendar_fields(spark: SparkSession, folder: str) -> DataFrame:
    return mart.calendar_fields(Tables(spark, folder).meter_readings)


# Monthly reports.

def monthly_total(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_total(_mart(Tables(spark, folder)))


def monthly_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_by_fuel(_mart(Tables(spark, folder)))


def by_plant_report(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.by_plant_report(_mart(Tables(spark, folder)))


def monthly_wide(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_wide(_mart(Tables(spark, folder)))


def complex_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly.complex_rollup(_mart(t), t.plant_units)


# Annual figures.

def annual_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return annual.annual_by_fuel(_mart(Tables(spark, folder)))


def annual_by_plant(spark: SparkSession, folder: str) -> DataFrame:
    return annual.annual_by_plant(_mart(Tables(spark, folder)))


def annual_by_plant_known_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Annual GWh of plants with a known capacity only, as capacity reports use it."""
    return annual.annual_by_plant(_mart(Tables(spark, folder)), known_capacity_only=True)


def full_years(spark: SparkSession, folder: str) -> DataFrame:
    return annual.full_years(_mart(Tables(spark, folder)))


def partial_years(spark: SparkSession, folder: str) -> DataFrame:
    return annual.partial_years(_mart(Tables(spark, folder)))


def latest_year_slice(spark: SparkSession, folder: str) -> DataFrame:
    return annual.latest_year_slice(_stored_mart(Tables(spark, folder)))


def latest_year_total(spark: SparkSession, folder: str) -> DataFrame:
    return annual.latest_year_total(_stored_mart(Tables(spark, folder)))


def annual_totals(spark: SparkSession, folder: str) -> DataFrame:
    return annual.annual_totals(annual.annual_by_plant(_mart(Tables(spark, folder))))


def annual_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return annual.annual_matrix(annual.annual_by_plant(_mart(Tables(spark, folder))), MATRIX_YEARS)


def rank_plants(spark: SparkSession, folder: str) -> DataFrame:
    m = _stored_mart(Tables(spark, folder))
    return annual.rank_plants(annual.annual_by_plant(m), monthly=m)


def annual_by_complex(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return annual.annual_by_complex(_mart(t), t.plant_units)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return annual.run_summary(_mart(Tables(spark, folder)))


# Capacity and headline figures.

def installed_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.installed_capacity(Tables(spark, folder).plant_units)


def capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return capacity.capacity_factor(_stored_mart(t), t.plant_units)


def average_capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return capacity.average_capacity_factor(capacity.capacity_factor(_stored_mart(t), t.plant_units))


def capacity_factor_calendar_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity factors against each year's real hours: 8,784 in leap years."""
    t = Tables(spark, folder)
    factors = capacity.capacity_factor(_stored_mart(t), t.plant_units, hours=None)
    return factors.select("plant_id", "year", capacity.calendar_hours(F.col("year")).cast("int").alias("hours"), "gwh", "factor")


def capacity_factor_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return capacity.capacity_factor_matrix(capacity.capacity_factor(_stored_mart(t), t.plant_units),
                                           t.plant_units)


def top_plant(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.top_plant(_stored_mart(Tables(spark, folder)))


def top_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.top_fuel(_stored_mart(Tables(spark, folder)))


def fuel_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.fuel_share_by_year(_stored_mart(Tables(spark, folder)))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return capacity.headline_metrics(t.meter_readings, _stored_mart(t), t.plant_units)


def implausible_output(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.implausible_output(_mart(Tables(spark, folder)))


def low_output_plants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return capacity.low_output_plants(_stored_mart(t), t.plant_units, LOW_FACTOR)


# Seasonality and colour scales.

def seasonality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return seasonality.seasonality(_mart(Tables(spark, folder)))


def typical_year(spark: SparkSession, folder: str) -> DataFrame:
    return seasonality.typical_year(seasonality.seasonality(_mart(Tables(spark, folder))))


def align_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    m = _stored_mart(t)
    ranking = annual.rank_plants(annual.annual_by_plant(m), monthly=m)
    return seasonality.align_seasonality(seasonality.seasonality(m), ranking, t.plant_units)


def seasonality_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return seasonality.seasonality_matrix(seasonality.seasonality(_mart(t)), t.plant_units)


def heat_scale(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    m = _stored_mart(t)
    matrix = annual.annual_matrix(annual.annual_by_plant(m), MATRIX_YEARS)
    factors = capacity.capacity_factor(m, t.plant_units)
    seasonal = seasonality.seasonality_matrix(seasonality.seasonality(m), t.plant_units)
    return seasonality.heat_scale(matrix, factors, seasonal)


# Reconciliation with published figures.

def reported_latest(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reported_latest(Tables(spark, folder).published_output)


def _reconciled(t: Tables) -> DataFrame:
    return reconcile.reconcile(annual.annual_by_fuel(_mart(t)),
                               reconcile.reported_latest(t.published_output))


def reconcile_figures(spark: SparkSession, folder: str) -> DataFrame:
    return _reconciled(Tables(spark, folder))


def variance_band(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.variance_band(_reconciled(Tables(spark, folder)))


def variance_review(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile.variance_review(_reconciled(t), t.gap_bounds)


# Stored-history quality.

def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stored_days(Tables(spark, folder).meter_readings)


def pending_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.pending_days(spark, t.meter_readings, t.plant_units, BACKFILL_START, AS_OF, False, THRESHOLD)


def day_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.day_status(spark, t.meter_readings, t.plant_units, BACKFILL_START, AS_OF, THRESHOLD)


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.completeness(t.meter_readings, t.plant_units, THRESHOLD)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_readings(Tables(spark, folder).meter_readings)


def plant_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.plant_day_completeness(Tables(spark, folder).meter_readings)


def unknown_plant_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.unknown_plant_readings(t.meter_readings, t.plant_units)


def post_sale_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.post_sale_readings(t.meter_readings, t.plant_units)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coverage(Tables(spark, folder).meter_readings)


def raw_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.raw_sample(t.meter_readings, t.plant_units, SAMPLE_ROWS)


def plant_reference(spark: SparkSession, folder: str) -> DataFrame:
    return quality.plant_reference(Tables(spark, folder).plant_units)


# Feed replies.

def check_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    return feed.check_feed_schema(Tables(spark, folder).fetch_responses)


def extract_plant_id(spark: SparkSession, folder: str) -> DataFrame:
    return feed.extract_plant_id(Tables(spark, folder).feed_rows)


def coerce_mwh(spark: SparkSession, folder: str) -> DataFrame:
    return feed.coerce_mwh(Tables(spark, folder).feed_rows)


def fleet_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return feed.fleet_filter(t.feed_rows, t.plant_units)


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Kept feed rows; the rows dropped per reply, by reason, are written alongside."""
    t = Tables(spark, folder)
    stores.write_table(feed.reply_row_counts(t.feed_rows, t.plant_units), scratch_path(spark, "feed-drops"))
    return feed.normalize_feed(t.feed_rows, t.plant_units)


def _graded(t: Tables) -> DataFrame:
    return attempts.grade_replies(t.fetch_responses, t.feed_rows, t.plant_units, THRESHOLD)


def _resolved(t: Tables) -> DataFrame:
    return attempts.resolve_attempts(_graded(t), MAX_ATTEMPTS)


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.response_outcomes(_graded(Tables(spark, folder)))


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.decisions(_resolved(Tables(spark, folder)))


def problem_days(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.problem_days(_resolved(Tables(spark, folder)))


def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.retry_backlog(attempts.problem_days(_resolved(Tables(spark, folder))), RETRY_LIMIT)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return attempts.status_counts(attempts.problem_days(_resolved(Tables(spark, folder))))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantined feed rows to a fresh folder and returns them read back."""
    t = Tables(spark, folder)
    path = scratch_path(spark, "quarantine")
    stores.write_table(feed.feed_rejects(t.feed_rows, t.plant_units), path)
    return spark.read.parquet(path).select("response_id", "powerPlantName", "date", "reason")


def problem_log(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the problem log to a fresh folder and reads it back with its schema."""
    path = scratch_path(spark, "problem-log")
    stores.write_problem_log(attempts.problem_days(_resolved(Tables(spark, folder))), path)
    return stores.read_problem_log(spark, path)


def dataset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    problems = attempts.problem_days(_resolved(t))
    return metadata.dataset_metadata(t.meter_readings, t.plant_units, problems, AS_OF, THRESHOLD)


def plant_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.plant_candidates(spark, t.plant_catalog, t.plant_units, SEARCH_KEYWORDS)


def _new_rows(t: Tables) -> DataFrame:
    return backfills.kept_rows(_resolved(t), t.feed_rows, t.plant_units)


def append_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return backfills.append_readings(t.meter_readings, _new_rows(t))


def _backfill(spark: SparkSession, t: Tables, store: DayStore, log_path: str,
              refetch_partial: bool = False) -> backfills.BackfillRun:
    return backfills.backfill(spark, store, t.plant_units, t.fetch_responses, t.feed_rows, BACKFILL_START, AS_OF,
                              log_path, THRESHOLD, MAX_ATTEMPTS, RETRY_LIMIT, refetch_partial=refetch_partial)


def backfill_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Backfills the pending days into a fresh store over the stored history; returns the appended rows."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "backfill")
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    return _backfill(spark, t, store, f"{root}/problem-log").appended


def upsert_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Merges every ok or partial batch-day into a fresh store over the history; returns the store."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "upsert")
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    backfills.upsert_batch_days(store, t.plant_units, _resolved(t), t.feed_rows, f"{root}/staged")
    return store.readings()


def incremental_monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the mart, backfills, then rewrites only the months the new rows touch."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "refresh")
    mart_path = f"{root}/mart"
    incremental.write_monthly_store(mart.monthly_by_plant(t.meter_readings, t.plant_units), mart_path)
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    run = _backfill(spark, t, store, f"{root}/problem-log")
    incremental.refresh_months(t.meter_readings, run.appended, t.plant_units, mart_path)
    return incremental.read_monthly_store(spark, mart_path)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    problems = attempts.problem_days(_resolved(t))
    return reports.publish_reports(spark, t.meter_readings, t.plant_units, t.published_output, problems,
                                   AS_OF, scratch_path(spark, "reports"), SAMPLE_ROWS)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.dashboard_refresh(spark, t.meter_readings, t.plant_units, scratch_path(spark, "dashboard"))


def ingest_and_report(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Backfill, then every report over the updated store; returns the closing run summary.

    A ``run_folder`` keeps the run's store, log and reports, and lets a stopped run go on.
    """
    t = Tables(spark, folder)
    return runs.ingest_and_report(spark, t.meter_readings, t.plant_units, t.fetch_responses, t.feed_rows, t.published_output,
                                  BACKFILL_START, AS_OF, run_folder or scratch_path(spark, "run"), SAMPLE_ROWS, THRESHOLD, MAX_ATTEMPTS)


# Further checks of the stored history.

def day_batch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.day_batch_gaps(t.meter_readings, t.plant_units)


def hourly_spikes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.hourly_spikes(t.meter_readings, t.plant_units)


def monthly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.monthly_gaps(_mart(Tables(spark, folder)))


def batch_day_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.batch_day_status(t.meter_readings, t.plant_units, THRESHOLD)


# How output is spread over hours and years, and how plants ran.

def output_duration(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.output_duration(owned_readings(spark, folder))


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_profile(owned_readings(spark, folder))


def output_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.output_trend(_mart(Tables(spark, folder)))


def service_life_review(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    path = scratch_path(spark, "plant-days")
    stores.write_table(service_life.plant_days(t.meter_readings), path)
    return service_life.service_life_review(spark.read.parquet(path), t.plant_units, t.plant_starts)


# Checks of inputs and replies, and repairs of the history.

def plant_list_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog.plant_list_check(t.plant_units, t.plant_catalog)


def truncated_replies(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return revisions.truncated_replies(_graded(t), t.feed_rows, t.reply_counts)


def feed_revisions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    path = scratch_path(spark, "verdicts")
    stores.write_table(attempts.decisions(_resolved(t)), path)
    return revisions.feed_revisions(t.meter_readings, spark.read.parquet(path), t.feed_rows, t.plant_units)


def cleaned_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the hourly rows by fault (``fault=none`` is the clean history) and returns both monthly figures."""
    t = Tables(spark, folder)
    path = scratch_path(spark, "cleaned")
    stores.write_table(cleaning.sort_out(mart.owned_readings(t.meter_readings, t.plant_units), t.plant_units, SPIKE_LIMIT), path, ["fault"])
    return cleaning.restated_months(spark.read.parquet(path))


def import_csv_history(spark: SparkSession, folder: str) -> DataFrame:
    """Imports older CSV lines into a fresh store over the stored history; returns the appended rows."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "history")
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    return history.import_history(store, t.history_lines, f"{root}/rejects", f"{root}/staged")


def backfill_refetch_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Backfills pending and partial days into a fresh store over the history; returns the store."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "refetch")
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    _backfill(spark, t, store, f"{root}/problem-log", refetch_partial=True)
    return store.readings()


# The hourly history as one series, and what it says about plants and sites.

def complete_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the hourly series with its gaps estimated and returns both kinds of energy per month."""
    owned = owned_readings(spark, folder)
    measured, path = scratch_path(spark, "plant-hours"), scratch_path(spark, "completed")
    stores.write_table(hours.clock_hours(owned), measured)
    stores.write_table(hours.completed_hours(spark.read.parquet(measured), profiles.daily_profile(owned)), path)
    return hours.completed_months(spark.read.parquet(path))


def plant_outages(spark: SparkSession, folder: str) -> DataFrame:
    return hours.plant_outages(hours.clock_hours(owned_readings(spark, folder)), OUTAGE_HOURS)


def double_reported_output(spark: SparkSession, folder: str) -> DataFrame:
    return hours.double_reported_output(owned_readings(spark, folder), Tables(spark, folder).plant_units)


def year_end_outlook(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outlook.year_end_outlook(t.meter_readings, _stored_mart(t), t.plant_units)


def output_revisions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return run_changes.output_revisions(_graded(t), t.feed_rows, t.plant_units, MAX_ATTEMPTS)


# Ids of plants.

def match_plant_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return plant_matching.match_plant_ids(t.plant_units, t.plant_catalog)


def renumbered_plants(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    coded = renumbering.coded_readings(t.market_readings, t.plant_catalog, t.plant_units)
    return renumbering.renumbered_plants(renumbering.gap_days(coded, t.meter_readings))


def recover_renumbered_output(spark: SparkSession, folder: str) -> DataFrame:
    """Takes renumbered output into a fresh store over the history; returns the published figures against both."""
    t = Tables(spark, folder)
    root = scratch_path(spark, "recovery")
    store = DayStore(spark, f"{root}/store", base=t.meter_readings)
    reported = reconcile.reported_latest(t.published_output)
    return recovery.recover_renumbered_output(store, t.market_readings, t.plant_catalog, t.plant_units, reported, root)
