"""Jobs give the same rows in a session that leaves Spark's settings at their defaults."""

import pytest

from wattline import jobs

JOBS = [
    jobs.align_seasonality,
    jobs.by_plant_report,
    jobs.dashboard_refresh,
    jobs.heat_scale,
    jobs.ingest_and_report,
    jobs.monthly_wide,
    jobs.publish_reports,
    jobs.rank_plants,
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_same_rows_without_a_partition_setting(spark, small, job):
    plain = spark.newSession()
    plain.conf.unset("spark.sql.shuffle.partitions")
    assert rows_of(job(plain, small)) == rows_of(job(spark, small))
