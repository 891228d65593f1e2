"""How well each plant ran between its start and the end of its ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import half_even_percent

HOURS_PER_DAY = 24


def plant_days(readings: DataFrame) -> DataFrame:
    """Output per plant and date: the hourly history folded to what a lifetime review needs."""
    return readings.groupBy("plant_id", "reading_date").agg(F.sum("mwh").alias("mwh"))


def service_life_review(daily: DataFrame, plants: DataFrame, starts: DataFrame) -> DataFrame:
    """Days expected and present, output and capacity factor of every listed plant.

    ``daily`` comes from :func:`plant_days`; it is read several times, so a
    large history should be stored first.  A plant without a known start
    counts from its own first reading.
    """
    first_day, last_day = daily.select(F.min("reading_date")).scalar(), daily.select(F.max("reading_date")).scalar()
    own_first = daily.groupBy("plant_id").agg(F.min("reading_date").alias("own_first"))
    spans = (plants.select("plant_id", "capacity_mw", "owned_until").join(starts, "plant_id", "left").join(own_first, "plant_id", "left")
             .select("plant_id", "capacity_mw",
                     F.when(F.col("started_on").isNotNull(), F.greatest("started_on", first_day)).otherwise(F.col("own_first")).alias("from_date"),
                     F.least("owned_until", last_day).alias("to_date")))
    inside = daily.join(small_side(spans.select("plant_id", "from_date", "to_date")), "plant_id").where(
        F.col("reading_date").between(F.col("from_date"), F.col("to_date")))
    ran = inside.groupBy("plant_id").agg(F.count(F.lit(1)).alias("days"), F.sum("mwh").cast("decimal(28,3)").alias("mwh"))
    expected = F.greatest(F.coalesce(F.datediff("to_date", "from_date") + 1, F.lit(0)), F.lit(0)).cast("bigint")
    rows = spans.join(ran, "plant_id", "left").select(
        "*", expected.alias("expected_days"), F.coalesce("days", F.lit(0).cast("bigint")).alias("present"))
    possible = F.col("capacity_mw") * (F.col("present") * HOURS_PER_DAY).cast("decimal(12,0)")
    return rows.select("plant_id", "from_date", "to_date", "expected_days", F.col("present").alias("days"),
                       half_even_percent(F.col("present"), F.col("expected_days"), 1).alias("availability"),
                       "mwh", half_even_percent(F.col("mwh"), possible).alias("factor"))


SERVICE_LIFE_REVIEW_SQL = """
WITH ends AS (SELECT min(reading_date) AS lo, max(reading_date) AS hi FROM meter_readings),
own AS (SELECT plant_id, min(reading_date) AS lo FROM meter_readings GROUP BY 1),
spans AS (SELECT u.plant_id, u.capacity_mw,
                 CASE WHEN s.started_on IS NULL THEN own.lo ELSE greatest(s.started_on, (SELECT lo FROM ends)) END AS from_date,
                 least(u.owned_until, (SELECT hi FROM ends)) AS to_date
          FROM plant_units u LEFT JOIN plant_starts s ON u.plant_id = s.plant_id LEFT JOIN own ON u.plant_id = own.plant_id),
ran AS (SELECT s.*, greatest(coalesce(to_date - from_date + 1, 0), 0) AS expected_days,
               (SELECT count(DISTINCT reading_date) FROM meter_readings m WHERE m.plant_id = s.plant_id AND m.reading_date BETWEEN s.from_date AND s.to_date) AS days,
               (SELECT sum(mwh) FROM meter_readings m WHERE m.plant_id = s.plant_id AND m.reading_date BETWEEN s.from_date AND s.to_date) AS mwh
        FROM spans s)
SELECT plant_id, from_date, to_date, expected_days, days,
       CASE WHEN expected_days > 0 THEN round_even(CAST(days * 1000 AS DOUBLE) / expected_days, 0) / 10 END AS availability, mwh,
       CASE WHEN capacity_mw * days <> 0 THEN CAST(round_even(CAST(mwh * 100 AS DOUBLE) / CAST(capacity_mw * 24 * days AS DOUBLE), 0) AS BIGINT) END AS factor
FROM ran
"""
