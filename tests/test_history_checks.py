"""Output profiles, feed checks and repairs of the history against their expected SQL."""

import datetime as dt
from decimal import Decimal as D

import pytest
from compare import assert_same

from wattline import jobs
from wattline.operators import catalog, cleaning, profiles, revisions, service_life
from wattline.plans import backfill, history
from wattline.schemas import HISTORY_LINES
from wattline.sources.store import DayStore

CASES = [
    (jobs.output_duration, profiles.OUTPUT_DURATION_SQL),
    (jobs.daily_profile, profiles.DAILY_PROFILE_SQL),
    (jobs.output_trend, profiles.OUTPUT_TREND_SQL),
    (jobs.service_life_review, service_life.SERVICE_LIFE_REVIEW_SQL),
    (jobs.plant_list_check, catalog.PLANT_LIST_CHECK_SQL),
    (jobs.truncated_replies, revisions.TRUNCATED_REPLIES_SQL),
    (jobs.feed_revisions, revisions.FEED_REVISIONS_SQL),
    (jobs.cleaned_restatement, cleaning.CLEANED_RESTATEMENT_SQL),
    (jobs.import_csv_history, history.IMPORT_CSV_HISTORY_SQL),
    (jobs.backfill_refetch_partial, backfill.REFETCHED_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        found = job(spark, folder)
        names = found.columns
        assert_same(found, folder, f"SELECT {', '.join(names)} FROM ({sql})")


def test_duration_points_are_reached_outputs(spark):
    rows = [(dt.date(2024, 1, 1), f"{h:02d}:00", 1, D(h)) for h in range(1, 11)]
    found = profiles.output_duration(spark.createDataFrame(rows, "reading_date date, hour string, plant_id long, mwh decimal(18,3)"))
    assert tuple(found.first()) == (1, 10, D(10), D(6), D(2))


def test_duration_points_beside_sums_beyond_the_range_of_a_value(spark):
    day, most = dt.date(2024, 1, 1), D("999999999999999.999")
    rows = [(day, "00:00", 1, most), (day, "00:00", 1, most), (day, "01:00", 1, -most), (day, "01:00", 1, -most), (day, "24:30", 1, most)]
    rows += [(day, f"{h:02d}:00", 1, D(h)) for h in range(2, 19)]
    found = profiles.output_duration(spark.createDataFrame(rows, "reading_date date, hour string, plant_id long, mwh decimal(18,3)"))
    assert tuple(found.first()) == (1, 20, most, D(11), D(3))


def test_history_lines_made_up_for_the_test(spark, scratch):
    header = "pp_id, date ,hour,production_mwh"
    lines = ["7.0,2019-03-05T00:00:00+03:00,01:00, 1.5 ", "7,2019-03-05,,", "7,2019-03-05,,", header, "7,2019-03", "7,2019-02-30,01:00,1",
             "x,2019-03-05,01:00,1", "7,2019-03-05,01:00,1.2345", "7,2020-01-01,01:00,1"]
    frame = spark.createDataFrame([(i, "old.csv", header, line) for i, line in enumerate(lines)], HISTORY_LINES)
    held = spark.createDataFrame([(dt.date(2020, 1, 1), "00:00", 9, None, D(1))], "reading_date date, hour string, plant_id long, meter_id long, mwh decimal(18,3)")
    store = DayStore(spark, f"{scratch}/store", base=held)
    first = history.import_history(store, frame, f"{scratch}/rejects", f"{scratch}/one").collect()
    day = dt.date(2019, 3, 5)
    assert sorted(map(tuple, first), key=str) == sorted([(day, "01:00", 7, D("1.500")), (day, None, 7, None), (day, None, 7, None)], key=str)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert reasons == ["bad_date", "bad_mwh", "bad_plant", "field_count"]
    assert history.import_history(store, frame, f"{scratch}/again", f"{scratch}/two").count() == 0
    assert store.readings().count() == 4
