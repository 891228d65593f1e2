"""Re-runs, restarts and partial rewrites of the stored tables."""

import os

import pytest
from pyspark.sql import functions as F
from rows import D, day, plants, readings

from wattline.operators import attempts, mart
from wattline.plans import backfill as backfills, incremental, reports
from wattline.sources import store as stores
from wattline.sources.store import DayStore
from wattline.sources.tables import Tables
from wattline.streaming import monthly as monthly_stream

FIELDS = ["date", "hour", "powerPlantName", "total"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backfill_rerun_appends_nothing_and_resumes(spark, medium, scratch):
    t = Tables(spark, medium)
    store = DayStore(spark, f"{scratch}/store", base=t.meter_readings)
    args = (t.plant_units, t.fetch_responses, t.feed_rows, "2025-09-01", "2026-01-19", f"{scratch}/log")
    first = backfills.backfill(spark, store, *args, days_per_commit=40)
    appended = rows_of(first.appended)
    assert appended
    second = backfills.backfill(spark, store, *args)
    assert second.days == [] or rows_of(second.appended) == []
    # A run stopped after its first commit, then restarted, ends with the same store and log.
    other = DayStore(spark, f"{scratch}/other", base=t.meter_readings)
    partial = backfills.backfill(spark, other, t.plant_units, t.fetch_responses, t.feed_rows,
                                 "2025-09-01", "2025-10-20", f"{scratch}/log2", days_per_commit=40)
    assert partial.days
    backfills.backfill(spark, other, *args[:4], "2026-01-19", f"{scratch}/log2", days_per_commit=40)
    assert rows_of(other.readings()) == rows_of(store.readings())
    assert rows_of(stores.read_day_log(spark, f"{scratch}/log2")) == rows_of(stores.read_day_log(spark, f"{scratch}/log"))


def test_upsert_is_idempotent_and_leaves_other_days(spark, small, scratch):
    t = Tables(spark, small)
    resolved = attempts.resolve_attempts(attempts.grade_replies(t.fetch_responses, t.feed_rows, t.plant_units))
    store = DayStore(spark, f"{scratch}/store", base=t.meter_readings)
    backfills.upsert_batch_days(store, t.plant_units, resolved, t.feed_rows, f"{scratch}/staged1")
    once = rows_of(store.readings())
    written = sorted(os.listdir(f"{scratch}/store"))
    assert once and written
    assert store.readings().where("reading_date < '2025-09-01'").count() == t.meter_readings.where("reading_date < '2025-09-01'").count()
    # A second merge of one batch-day rewrites its own day and no other.
    one = resolved.where(F.col("status") == "ok").orderBy("request_date", "fleet_id").limit(1)
    changed = {f"reading_date={r.reading_date}" for r in backfills.kept_rows(one, t.feed_rows, t.plant_units)
               .select("reading_date").distinct().collect()} | {f"reading_date={one.first().request_date}"}

    def stamps():
        return {d: os.path.getmtime(f"{scratch}/store/{d}") for d in os.listdir(f"{scratch}/store")
                if d.startswith("reading_date=") and d not in changed}

    before = stamps()
    backfills.upsert_batch_days(store, t.plant_units, one, t.feed_rows, f"{scratch}/staged2")
    assert before and stamps() == before
    assert rows_of(store.readings()) == once


def test_incremental_refresh_equals_rebuild_and_keeps_other_months(spark, scratch):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7)])
    old = readings(spark, [("2021-01-01", "00:00", 1, "1"), ("2021-02-01", "00:00", 1, "2")])
    new = readings(spark, [("2021-02-03", "00:00", 1, "5")])
    path = f"{scratch}/mart"
    incremental.write_monthly_store(mart.monthly_by_plant(old, p), path)
    january = os.listdir(f"{path}/period=2021-01")
    before = {f: os.path.getmtime(f"{path}/period=2021-01/{f}") for f in january}
    incremental.refresh_months(old, new, p, path)
    after = {f: os.path.getmtime(f"{path}/period=2021-01/{f}") for f in os.listdir(f"{path}/period=2021-01")}
    assert before == after
    got = {r.period: r.mwh for r in incremental.read_monthly_store(spark, path).collect()}
    assert got == {"2021-01": D("1.0"), "2021-02": D("7.0")}


def test_problem_log_round_trip_and_absent_log(spark, small, scratch):
    t = Tables(spark, small)
    problems = attempts.problem_days(attempts.resolve_attempts(
        attempts.grade_replies(t.fetch_responses, t.feed_rows, t.plant_units)))
    stores.write_problem_log(problems, f"{scratch}/log")
    assert rows_of(stores.read_problem_log(spark, f"{scratch}/log")) == rows_of(problems)
    absent = stores.read_problem_log(spark, f"{scratch}/missing")
    assert absent.count() == 0 and absent.columns == ["fleet_id", "day", "status", "detail"]


def test_publish_one_report_leaves_the_others(spark, small, scratch):
    t = Tables(spark, small)
    problems = attempts.problem_days(attempts.resolve_attempts(
        attempts.grade_replies(t.fetch_responses, t.feed_rows, t.plant_units)))
    counts = reports.publish_reports(spark, t.meter_readings, t.plant_units, t.published_output, problems,
                                     "2026-01-19", f"{scratch}/reports")
    assert {r.report for r in counts.collect()} == set(reports.REPORTS)
    stamp = os.path.getmtime(f"{scratch}/reports/sample")
    again = reports.publish_reports(spark, t.meter_readings, t.plant_units, t.published_output, problems,
                                    "2026-01-19", f"{scratch}/reports", only=["summary"])
    assert [r.report for r in again.collect()] == ["summary"]
    assert os.path.getmtime(f"{scratch}/reports/sample") == stamp


def _land(spark, df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_monthly_stream_with_late_rows_and_restart(spark, scratch):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "10", "2021-01-15", 7)])
    batches = [
        [("2021-01-01", "00:00", 1, "0.125"), ("2021-02-01", "00:00", 1, "1")],
        [("2021-01-02", "00:00", 1, "0.125"), ("2021-01-20", "00:00", 2, "4")],  # late January rows
        [("2021-01-10", None, 2, "3"), ("2021-03-01", "00:00", 99, None)],
    ]
    land, sums, ck = f"{scratch}/landing", f"{scratch}/sums", f"{scratch}/ck"
    for i, b in enumerate(batches[:2]):
        _land(spark, readings(spark, b), f"{land}/part-{i}")
    monthly_stream.start_monthly_stream(spark, f"{land}/*", p, sums, ck).awaitTermination()
    _land(spark, readings(spark, batches[2]), f"{land}/part-2")
    monthly_stream.start_monthly_stream(spark, f"{land}/*", p, sums, ck).awaitTermination()
    streamed = rows_of(monthly_stream.monthly_from_stream(spark, sums, p))
    everything = readings(spark, [r for b in batches for r in b])
    assert streamed == rows_of(mart.monthly_by_plant(everything, p))
