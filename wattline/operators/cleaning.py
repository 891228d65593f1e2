"""Repeated rows and meter spikes: taken out of the hourly history, and what that changes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import MONTH_MWH_TYPE
from wattline.operators.mart import OWNED_READINGS_SQL
from wattline.schemas import METER_READINGS

KEPT, REPEAT, SPIKE = "none", "repeat", "spike"


def sort_out(owned: DataFrame, plants: DataFrame, limit: float = 2) -> DataFrame:
    """Every owned row with its ``fault``: all but one of equal rows repeat, then spikes go.

    Equal rows stand once per fault, with their number in ``copies``, so rows
    repeated very often stay small.  A spike is above ``limit`` times what the
    plant's capacity gives in an hour; plants without a capacity have none.
    """
    columns = [f.name for f in METER_READINGS.fields]
    distinct = owned.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    capacity = plants.where(F.col("capacity_mw") > 0).select("plant_id", "capacity_mw")
    spike = F.coalesce(F.abs("mwh") > F.col("capacity_mw") * F.lit(Decimal(str(limit))), F.lit(False))
    first = F.struct(F.when(spike, SPIKE).otherwise(KEPT).alias("fault"), F.lit(1).cast("bigint").alias("copies"))
    others = F.struct(F.lit(REPEAT).alias("fault"), (F.col("n") - 1).alias("copies"))
    split = F.explode(F.when(F.col("n") > 1, F.array(first, others)).otherwise(F.array(first)))
    return distinct.join(small_side(capacity), "plant_id", "left").select(*columns, split.alias("s")).select(*columns, "s.*")


def restated_months(sorted_out: DataFrame) -> DataFrame:
    """Monthly output per plant before and after cleaning, with the rows removed for each fault."""
    def total(rows: F.Column) -> F.Column:
        return F.bround(F.sum(F.when(rows, F.col("mwh") * F.col("copies").cast("decimal(12,0)"))), 1).cast(MONTH_MWH_TYPE)

    def removed(fault: str) -> F.Column:
        return F.sum(F.when(F.col("fault") == fault, F.col("copies")).otherwise(0)).alias(f"{fault}s")

    return sorted_out.groupBy(F.year("reading_date").alias("year"), F.month("reading_date").alias("month"), "plant_id").agg(
        total(F.lit(True)).alias("mwh"), total(F.col("fault") == KEPT).alias("clean_mwh"), removed(REPEAT), removed(SPIKE))


CLEANED_RESTATEMENT_SQL = f"""
WITH owned AS ({OWNED_READINGS_SQL}),
counted AS (SELECT *, row_number() OVER (PARTITION BY reading_date, hour, plant_id, meter_id, mwh) AS copy FROM owned),
graded AS (SELECT c.*, copy > 1 AS repeated,
                  copy = 1 AND coalesce(u.capacity_mw > 0 AND abs(c.mwh) > 2 * u.capacity_mw, false) AS spike
           FROM counted c LEFT JOIN plant_units u ON c.plant_id = u.plant_id)
SELECT year(reading_date) AS year, month(reading_date) AS month, plant_id,
       round_even(sum(mwh), 1) AS mwh, round_even(sum(mwh) FILTER (WHERE NOT repeated AND NOT spike), 1) AS clean_mwh,
       count(*) FILTER (WHERE repeated) AS repeats, count(*) FILTER (WHERE spike) AS spikes
FROM graded GROUP BY 1, 2, 3
"""
