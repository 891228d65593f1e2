"""Hourly series, outlooks, run changes and plant ids against their expected SQL and by hand."""

import pytest
from compare import assert_same
from rows import D, day, plants, readings

from wattline import jobs
from wattline.operators import hours, outlook, plant_matching, renumbering, run_changes
from wattline.plans import recovery
from wattline.schemas import MARKET_READINGS, PLANT_CATALOG
from wattline.sources.store import DayStore

CASES = [
    (jobs.complete_history, hours.COMPLETE_HISTORY_SQL),
    (jobs.plant_outages, hours.PLANT_OUTAGES_SQL),
    (jobs.double_reported_output, hours.DOUBLE_REPORTED_OUTPUT_SQL),
    (jobs.year_end_outlook, outlook.YEAR_END_OUTLOOK_SQL),
    (jobs.output_revisions, run_changes.OUTPUT_REVISIONS_SQL),
    (jobs.match_plant_ids, plant_matching.MATCH_PLANT_IDS_SQL),
    (jobs.renumbered_plants, renumbering.RENUMBERED_PLANTS_SQL),
    (jobs.recover_renumbered_output, renumbering.RECOVER_RENUMBERED_OUTPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        found = job(spark, folder)
        assert_same(found, folder, f"SELECT {', '.join(found.columns)} FROM ({sql})")


def test_an_outage_spans_hours_without_rows(spark):
    idle = [("2021-01-01", f"{h:02d}:00", 1, "0") for h in range(20)] + [("2021-01-01", "23:00", 1, "-1")]
    idle += [("2021-01-02", f"{h:02d}:00", 1, "0") for h in range(9)]
    owned = readings(spark, [*idle, ("2021-01-02", "09:00", 1, "3"), ("2021-01-02", "10:00", 1, "0")])
    found = hours.plant_outages(hours.clock_hours(owned)).collect()
    assert [tuple(r) for r in found] == [(1, day("2021-01-01"), "00:00", day("2021-01-02"), "08:00", 30, 3, False)]


def test_recovered_output_is_added_once(spark, scratch):
    # Made-up plant 1 was fed as 900 on 2 January; 901 reports alongside it.
    listed = plants(spark, [(1, "A", "Wind", "10", None, 7)])
    held = readings(spark, [("2021-01-01", "00:00", 1, "1000"), ("2021-01-03", "00:00", 1, "1000")])
    catalog = spark.createDataFrame([(1, "A", None, "CODE1", "Wind", None, None)], PLANT_CATALOG)
    market = spark.createDataFrame([(day("2021-01-02"), "00:00", 900, "code1 ", D(500)), (day("2021-01-02"), "00:00", 900, "OTHER", D(7)),
                                    (day("2021-01-03"), "00:00", 901, "CODE1", D(9))], MARKET_READINGS)
    reported = spark.createDataFrame([(2021, "Wind", D("2.5"), 2022)], "year int, fuel_type string, reported_gwh decimal(18,1), edition int")
    store = DayStore(spark, f"{scratch}/store", base=held)
    for turn, before in (("one", "2.0"), ("two", "2.5")):
        row = recovery.recover_renumbered_output(store, market, catalog, listed, reported, f"{scratch}/{turn}").first()
        assert (row.before_gwh, row.after_gwh, row.after_diff) == (D(before), D("2.5"), 0)
    assert store.readings().count() == 3


def test_recovery_writes_only_the_recovered_rows(spark, scratch):
    # Made-up plant 1 was fed as 900 on 2 January, when plant 2 has a stored row.
    listed = plants(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "10", None, 7)])
    held = readings(spark, [("2021-01-01", "00:00", 1, "1000"), ("2021-01-02", "00:00", 2, "1000")])
    catalog = spark.createDataFrame([(1, "A", None, "CODE1", "Wind", None, None)], PLANT_CATALOG)
    market = spark.createDataFrame([(day("2021-01-02"), "00:00", 900, "CODE1", D(500))], MARKET_READINGS)
    reported = spark.createDataFrame([(2021, "Wind", D("2.5"), 2022)], "year int, fuel_type string, reported_gwh decimal(18,1), edition int")
    store = DayStore(spark, f"{scratch}/store", base=held)
    row = recovery.recover_renumbered_output(store, market, catalog, listed, reported, f"{scratch}/one").first()
    assert (row.before_gwh, row.after_gwh) == (D("2.0"), D("2.5"))
    added = (day("2021-01-02"), "00:00", 1, None, D(500))
    assert [tuple(r) for r in store.written_rows().select(*held.columns).collect()] == [added]
    assert sorted(map(tuple, store.readings().select(*held.columns).collect()), key=str) == sorted([*map(tuple, held.collect()), added], key=str)
    # A day replaced later holds only what it is given.
    store.replace_days(held.where("plant_id = 2"))
    assert store.readings().count() == 2
