"""The monthly mart: owned readings summed per plant and month.

Every report reads this mart.  Readings are cut off after a sold plant's last
owned day, summed per (year, month, plant) and rounded half-even to 0.1 MWh;
later totals add these rounded values, so each report agrees with the mart.

Plan shape: scan -> broadcast join with the (small) list of sold plants and
filter -> partial aggregate -> one shuffle on (year, month, plant_id) -> final
aggregate -> broadcast join of plant attributes.  The partial aggregate folds a
plant's rows inside each task before the shuffle, so a plant holding a large
share of all readings sends one row per task, not one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import is_bounded, small_side
from wattline.functions.values import MONTH_MWH_TYPE, period_of

PLANT_ATTRIBUTES = ["plant_name", "fuel_type", "capacity_mw", "location"]
MART_COLUMNS = ["year", "month", "plant_id", "mwh", *PLANT_ATTRIBUTES, "period"]


def owned_readings(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Readings a plant's owner still held: drops a sold plant's rows after ``owned_until``.

    Plants without a cut-off and ids missing from the plant list keep all rows;
    the last owned day itself counts.
    """
    sold = plants.where(F.col("owned_until").isNotNull()).select("plant_id", "owned_until")
    joined = readings.join(small_side(sold), "plant_id", "left")
    kept = joined.where(F.col("owned_until").isNull() | (F.col("reading_date") <= F.col("owned_until")))
    return kept.select(*readings.columns)


def attach_plants(df: DataFrame, plants: DataFrame,
                  attributes: list[str] | None = None) -> DataFrame:
    """Adds plant attributes by ``plant_id``; unknown ids stay, with nulls."""
    cols = attributes or PLANT_ATTRIBUTES
    dim = plants.select("plant_id", *cols)
    return df.join(small_side(dim), "plant_id", "left").select(*df.columns, *cols)


def calendar_fields(readings: DataFrame) -> DataFrame:
    """Adds ``year``, ``month`` and the ``yyyy-MM`` period of ``reading_date``."""
    year = F.year("reading_date")
    month = F.month("reading_date")
    return readings.select("*", year.alias("year"), month.alias("month"),
                           period_of(year, month).alias("period"))


def monthly_by_plant(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Monthly MWh per plant over owned readings, rounded half-even to 0.1.

    Every meter and every repeated row counts; a month whose values are all
    null sums to null.  Attributes join after the aggregate, on one row per
    plant-month instead of one per reading.

    When the list of sold plants is too long to broadcast, readings are first
    folded to one sum per plant and day (the partial aggregate does this
    inside each task, so a plant holding a large share of all rows sends one
    row per day and task), and only those sums meet the sold plants in a
    shuffle join.
    """
    rows = readings.select("reading_date", "plant_id", "mwh")
    sold = plants.where(F.col("owned_until").isNotNull()).select("plant_id", "owned_until")
    if not is_bounded(sold):
        rows = rows.groupBy("plant_id", "reading_date").agg(F.sum("mwh").alias("mwh"))
    owned = owned_readings(rows, plants)
    sums = (owned
            .groupBy(F.year("reading_date").alias("year"), F.month("reading_date").alias("month"),
                     "plant_id")
            .agg(F.bround(F.sum("mwh"), 1).cast(MONTH_MWH_TYPE).alias("mwh")))
    with_attrs = attach_plants(sums, plants)
    return with_attrs.select(
        "year", "month", "plant_id", "mwh", *PLANT_ATTRIBUTES,
        period_of(F.col("year"), F.col("month")).alias("period"))


MONTHLY_BY_PLANT_SQL = """
SELECT m.year, m.month, m.plant_id, m.mwh, p.plant_name, p.fuel_type, p.capacity_mw, p.location,
       CAST(m.year AS VARCHAR) || '-' || lpad(CAST(m.month AS VARCHAR), 2, '0') AS period
FROM (SELECT CAST(year(r.reading_date) AS INTEGER) AS year,
             CAST(month(r.reading_date) AS INTEGER) AS month,
             r.plant_id,
             CAST(round_even(sum(r.mwh), 1) AS DECIMAL(18,1)) AS mwh
      FROM meter_readings r LEFT JOIN plant_units u ON r.plant_id = u.plant_id
      WHERE u.owned_until IS NULL OR r.reading_date <= u.owned_until
      GROUP BY 1, 2, 3) m
LEFT JOIN plant_units p ON m.plant_id = p.plant_id
"""

OWNED_READINGS_SQL = """
SELECT r.reading_date, r.hour, r.plant_id, r.meter_id, r.mwh
FROM meter_readings r LEFT JOIN plant_units u ON r.plant_id = u.plant_id
WHERE u.owned_until IS NULL OR r.reading_date <= u.owned_until
"""

ATTACH_PLANTS_SQL = """
SELECT r.reading_date, r.hour, r.plant_id, r.meter_id, r.mwh,
       u.plant_name, u.fuel_type, u.capacity_mw, u.location
FROM meter_readings r LEFT JOIN plant_units u ON r.plant_id = u.plant_id
"""

CALENDAR_FIELDS_SQL = """
SELECT reading_date, hour, plant_id, meter_id, mwh,
       CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       strftime(reading_date, '%Y-%m') AS period
FROM meter_readings
"""
