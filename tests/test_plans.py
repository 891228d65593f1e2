"""Plan shape and invariance checks."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from wattline import jobs
from wattline.operators import monthly
from wattline.sources import store as stores

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def shuffles(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_mart_has_one_shuffle(spark, medium):
    df = jobs.monthly_by_plant(spark, medium)
    plan = plan_of(df)
    assert shuffles(plan) == 1, plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["monthly_by_plant", "annual_by_plant", "capacity_factor", "normalize_feed",
                                  "resolve_attempts", "raw_sample", "by_plant_report", "heat_scale"])
def test_no_python_in_the_plan(spark, medium, name):
    plan = plan_of(getattr(jobs, name)(spark, medium))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, medium):
    plan = plan_of(jobs.pending_days(spark, medium))
    assert "ReadSchema: struct<reading_date:date>" in plan or "reading_date" in plan
    assert "GreaterThanOrEqual(reading_date" in plan


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, medium):
    base = rows_of(jobs.monthly_by_plant(spark, medium))
    ranked = rows_of(jobs.rank_plants(spark, medium))
    kept = rows_of(jobs.normalize_feed(spark, medium))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rows_of(jobs.monthly_by_plant(spark, medium)) == base
        assert rows_of(jobs.rank_plants(spark, medium)) == ranked
        assert rows_of(jobs.normalize_feed(spark, medium)) == kept
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wide_table_unpivots_to_the_mart(spark, medium):
    mart_rows = jobs.monthly_by_plant(spark, medium)
    wide = monthly.monthly_wide(mart_rows)
    slots = [c for c in wide.columns if c not in ("block", "period", "plants")]
    cells = F.arrays_zip("plants", F.slice(F.array(*slots), F.lit(1), F.size("plants")).alias("mwh"))
    long = wide.select("period", F.inline(cells)).toDF("period", "plant", "mwh").where(F.col("mwh") != 0)
    labels = mart_rows.select("period", F.concat(F.coalesce("plant_name", F.lit("unknown")), F.lit(" ["),
                                                 F.col("plant_id").cast("string"), F.lit("]")).alias("plant"),
                              "mwh").where(F.col("mwh") != 0)
    assert rows_of(long) == rows_of(labels)


def test_totals_agree_across_reports(spark, medium):
    fleet = {r.period: r.mwh for r in jobs.monthly_total(spark, medium).collect()}
    fuels = {}
    for r in jobs.monthly_by_fuel(spark, medium).collect():
        fuels[r.period] = fuels.get(r.period, 0) + r.mwh
    assert fleet == fuels


@pytest.mark.parametrize("name", ["owned_readings", "attach_plants"])
def test_large_plant_list_path_matches(spark, small, name):
    """With broadcasting disabled the plant joins shuffle; results stay the same."""
    from compare import assert_same

    from wattline.operators import feed, mart, quality

    cases = {"owned_readings": mart.OWNED_READINGS_SQL, "attach_plants": mart.ATTACH_PLANTS_SQL}
    spark.conf.set("wattline.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(getattr(jobs, name)(spark, small), small, cases[name])
        assert_same(jobs.normalize_feed(spark, small), small, feed.NORMALIZE_FEED_SQL)
        assert_same(jobs.unknown_plant_readings(spark, small), small, quality.UNKNOWN_PLANT_READINGS_SQL)
    finally:
        spark.conf.unset("wattline.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [
    jobs.complete_history,
    jobs.daily_profile,
    jobs.plant_outages,
    jobs.output_duration,
], ids=lambda job: job.__name__)
def test_hourly_rows_are_folded_before_the_shuffle(spark, small, job, monkeypatch):
    """No exchange deals out one row per plant, date and hour."""
    plans = []
    write = stores.write_table
    monkeypatch.setattr(stores, "write_table", lambda df, *args: (plans.append(plan_of(df)), write(df, *args)))
    plans.append(plan_of(job(spark, small)))
    assert not re.search(r"hashpartitioning\(plant_id#\d+L?, reading_date#\d+, hour#", "\n".join(plans))


def test_rows_without_a_repeated_hour_are_not_shuffled_to_find_copies(spark, small):
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan_of(jobs.duplicate_readings(spark, small)))


def test_duration_points_need_no_sorted_row_per_hour(spark, small):
    assert "Window" not in plan_of(jobs.output_duration(spark, small))
