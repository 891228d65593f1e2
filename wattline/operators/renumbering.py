"""Listed plants whose output reached the feed under another id.

A metered unit keeps its registry code when its feed id changes.  The market
catalogue ties the code to the plant list, so an unlisted id can be held
against the days that its plant lacks in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import strip_space
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL
from wattline.operators.reconcile import REPORTED_LATEST_SQL


def _code(name: str) -> F.Column:
    return F.upper(strip_space(F.col(name)))


def coded_readings(market: DataFrame, catalog: DataFrame, plants: DataFrame) -> DataFrame:
    """Market readings whose registry code is that of a listed plant, with ``listed_id``."""
    codes = (catalog.join(small_side(plants.select(F.col("plant_id").alias("catalog_id"))), "catalog_id", "left_semi")
             .select(_code("eic").alias("code"), F.col("catalog_id").alias("listed_id")))
    rows = market.withColumn("code", _code("eic")).join(small_side(codes), "code")
    return rows.where(F.col("plant_id") != F.col("listed_id")).drop("code")


def gap_days(coded: DataFrame, readings: DataFrame) -> DataFrame:
    """(plant_id, listed_id, reading_date, gap): the dates of each id; ``gap`` if the listed plant has no row then."""
    dates = coded.groupBy("plant_id", "listed_id", "reading_date").agg(F.count(F.lit(1)).alias("rows"))
    asked = small_side(dates.select("listed_id").distinct())
    stored = (readings.select(F.col("plant_id").alias("listed_id"), "reading_date").join(asked, "listed_id", "left_semi")
              .distinct().withColumn("stored", F.lit(True)))
    return dates.join(stored, ["listed_id", "reading_date"], "left").select(
        "plant_id", "listed_id", "reading_date", F.col("stored").isNull().alias("gap"))


def renumbered_plants(days: DataFrame) -> DataFrame:
    """Each unlisted id with the listed plant of the same code; ``renumbered`` if it mostly fills that plant's gaps.

    An id that reports alongside its plant is another meter of the site, not a new number.
    """
    found = days.groupBy("plant_id", "listed_id").agg(
        F.min("reading_date").alias("from_date"), F.max("reading_date").alias("to_date"),
        F.count(F.lit(1)).alias("days"), F.count_if("gap").alias("gap_days"))
    return found.withColumn("renumbered", F.col("gap_days") * 2 > F.col("days"))


def recovered_readings(coded: DataFrame, days: DataFrame, renumbered: DataFrame) -> DataFrame:
    """The readings that belong on a listed plant's gap days, under its own id."""
    chosen = renumbered.where("renumbered").select("plant_id", "listed_id")
    wanted = days.where("gap").join(small_side(chosen), ["plant_id", "listed_id"], "left_semi").drop("gap")
    rows = coded.join(wanted, ["plant_id", "listed_id", "reading_date"], "left_semi")
    return rows.select("reading_date", "hour", F.col("listed_id").alias("plant_id"), "mwh")


RENUMBERED_CTE = """
coded AS (SELECT m.plant_id, c.catalog_id AS listed_id, m.reading_date, m.hour, m.mwh
          FROM market_readings m JOIN plant_catalog c ON upper(trim(m.eic)) = upper(trim(c.eic))
          WHERE c.catalog_id IN (SELECT plant_id FROM plant_units) AND m.plant_id <> c.catalog_id),
market_days AS (SELECT DISTINCT plant_id, listed_id, reading_date,
                  (listed_id, reading_date) NOT IN (SELECT (plant_id, reading_date) FROM meter_readings) AS gap FROM coded),
renumbered AS (SELECT plant_id, listed_id, min(reading_date) AS from_date, max(reading_date) AS to_date, count(*) AS days,
                      count(*) FILTER (WHERE gap) AS gap_days, count(*) FILTER (WHERE gap) * 2 > count(*) AS renumbered
               FROM market_days GROUP BY 1, 2)
"""

RENUMBERED_PLANTS_SQL = f"WITH {RENUMBERED_CTE} SELECT * FROM renumbered"

_EXTENDED_MART = MONTHLY_BY_PLANT_SQL.replace("FROM meter_readings r", "FROM extended r")

RECOVER_RENUMBERED_OUTPUT_SQL = f"""
WITH {RENUMBERED_CTE},
extended AS (SELECT reading_date, plant_id, mwh FROM meter_readings
             UNION ALL SELECT c.reading_date, c.listed_id, c.mwh FROM coded c JOIN market_days d USING (plant_id, listed_id, reading_date)
             JOIN renumbered r USING (plant_id, listed_id) WHERE d.gap AND r.renumbered),
before AS (SELECT year, fuel_type, CAST(round_even(sum(mwh) * 0.001, 1) AS DECIMAL(18,1)) AS gwh FROM ({MONTHLY_BY_PLANT_SQL}) GROUP BY 1, 2),
later AS (SELECT year, fuel_type, CAST(round_even(sum(mwh) * 0.001, 1) AS DECIMAL(18,1)) AS gwh FROM ({_EXTENDED_MART}) GROUP BY 1, 2)
SELECT p.year, p.fuel_type, p.reported_gwh, coalesce(b.gwh, 0) AS before_gwh, coalesce(a.gwh, 0) AS after_gwh,
       coalesce(b.gwh, 0) - p.reported_gwh AS before_diff, coalesce(a.gwh, 0) - p.reported_gwh AS after_diff
FROM ({REPORTED_LATEST_SQL}) p LEFT JOIN before b ON p.year = b.year AND p.fuel_type = b.fuel_type
LEFT JOIN later a ON p.year = a.year AND p.fuel_type = a.fuel_type
"""
