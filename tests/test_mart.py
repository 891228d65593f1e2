from compare import assert_same

from wattline import jobs
from wattline.operators import mart


def test_monthly_by_plant_matches_sql(spark, medium):
    assert_same(jobs.monthly_by_plant(spark, medium), medium, mart.MONTHLY_BY_PLANT_SQL)


def test_monthly_by_plant_on_odd_rows(spark, odd):
    assert_same(jobs.monthly_by_plant(spark, odd), odd, mart.MONTHLY_BY_PLANT_SQL)


def test_owned_attach_calendar(spark, small):
    assert_same(jobs.owned_readings(spark, small), small, mart.OWNED_READINGS_SQL)
    assert_same(jobs.attach_plants(spark, small), small, mart.ATTACH_PLANTS_SQL)
    assert_same(jobs.calendar_fields(spark, small), small, mart.CALENDAR_FIELDS_SQL)


def test_monthly_without_broadcast_matches(spark, odd):
    spark.conf.set("wattline.broadcast.maxRows", "0")
    try:
        unbounded = jobs.monthly_by_plant(spark, odd)
        assert_same(unbounded, odd, mart.MONTHLY_BY_PLANT_SQL)
    finally:
        spark.conf.unset("wattline.broadcast.maxRows")
