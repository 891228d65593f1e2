"""Hand-worked figures: exact ties, missing values, and rows that must never be lost."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wattline import jobs
from wattline.functions.values import capacity_factor, half_even_percent
from wattline.operators import monthly
from wattline.plans.backfill import merge_days
from wattline.sources.store import DayStore


@pytest.mark.parametrize("part,whole,places,want", [
    ("23", "80", 1, 28.8), ("0.3", "1.6", 1, 18.8), ("-0.3", "1.6", 1, -18.8), ("23", "40", 0, 58),
    ("1", "8", 0, 12), ("0", "5", 1, 0.0), ("5", "0", 0, None), (None, "5", 0, None)])
def test_percentages_round_half_even(spark, part, whole, places, want):
    row = spark.range(1).select(half_even_percent(F.lit(part).cast("decimal(18,1)"), F.lit(whole).cast("decimal(18,1)"), places))
    assert row.first()[0] == want


def test_capacity_factor_tie(spark):
    row = spark.range(1).select(capacity_factor(F.lit(D("503.7")), F.lit(D("100.00"))), capacity_factor(F.lit(D("1.0")), F.lit(D("0.00"))))
    assert tuple(row.first()) == (58, None)


def test_wide_table_takes_any_number_of_plants(spark):
    rows = spark.range(5_201).select(F.lit("2024-01").alias("period"), F.col("id").alias("plant_id"),
                                     F.lit("same name").alias("plant_name"), F.lit(D("1.5")).alias("mwh"))
    wide = monthly.monthly_wide(rows.unionByName(rows.limit(1).withColumn("period", F.lit("2024-02"))))
    blocks = wide.where("period = '2024-01'").select(F.size("plants").alias("n"), "p001").collect()
    assert len(blocks) == 27 and sum(b.n for b in blocks) == 5_201 and {b.p001 for b in blocks} == {D("1.5")}
    assert wide.where("period = '2024-02'").agg(F.sum("p001")).first()[0] <= D("1.5")
    assert wide.count() == 54


def test_rows_of_another_day_join_the_stored_ones(spark, scratch):
    day, schema = dt.date(2024, 5, 1), "reading_date date, hour string, plant_id long, meter_id long, mwh decimal(18,3)"
    base = spark.createDataFrame([(day, f"{h:02d}:00", p, None, D("1")) for h in range(24) for p in (1, 8)], schema)
    store = DayStore(spark, f"{scratch}/store", base=base)
    late = spark.createDataFrame([(day, "00:00", 1, None, D("9"))], schema)
    merge_days(store, late, None, f"{scratch}/one")
    assert store.readings().count() == 49
    # A refetched plant-day replaces only its own rows.
    gone = spark.createDataFrame([(day, 1)], "reading_date date, plant_id long")
    merge_days(store, late, gone, f"{scratch}/two")
    assert {r[0]: r[1] for r in store.readings().groupBy("plant_id").count().collect()} == {1: 1, 8: 24}


def test_leap_years_have_more_hours(spark, small):
    rows = jobs.capacity_factor_calendar_hours(spark, small).collect()
    fixed = {(r.plant_id, r.year): r.factor for r in jobs.capacity_factor(spark, small).collect()}
    assert {(r.plant_id, r.year) for r in rows} == set(fixed)
    assert all(r.hours == (8784 if r.year % 4 == 0 else 8760) for r in rows)
    assert all(r.factor == fixed[r.plant_id, r.year] for r in rows if r.hours == 8760)
