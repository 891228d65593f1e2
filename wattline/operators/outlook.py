"""Annual output of a year that is not over: measured months plus the usual output of the others."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import half_even_quotient, to_gwh
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL

TOTAL_TYPE = "decimal(28,1)"


def year_end_outlook(readings: DataFrame, monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Projected GWh of the mart's latest year for every plant with rows in it; no rows once the year is complete.

    A month is open until the store has a row, of any plant, from its last day
    or later.  Its usual output is the plant's mean in that calendar month over
    earlier years.  Months after the end of a plant's ownership do not count.
    """
    year = monthly.select(F.max("year")).scalar()
    last_day = readings.select(F.max("reading_date")).scalar()

    def month_end(month: F.Column) -> F.Column:
        return F.last_day(F.make_date(year, month, F.lit(1)))

    closed = month_end(F.col("month")) <= last_day
    this_year = monthly.where((F.col("year") == year) & (month_end(F.lit(12)) > last_day)).groupBy("plant_id").agg(
        F.coalesce(F.sum(F.when(closed, F.col("mwh"))), F.lit(0)).cast(TOTAL_TYPE).alias("measured_mwh"))
    tenths = half_even_quotient((F.sum("mwh") * 10).cast("decimal(38,0)"), F.count("mwh").cast("decimal(20,0)"))
    usual = (monthly.where(F.col("year") < year).groupBy("plant_id", "month")
             .agg((tenths * F.lit(Decimal("0.1"))).cast(TOTAL_TYPE).alias("usual_mwh")))
    owners = small_side(plants.select("plant_id", "owned_until"))
    ends = month_end(F.col("month"))
    is_open = (ends > last_day) & (F.col("owned_until").isNull() | (ends <= F.col("owned_until")))
    months = (this_year.join(owners, "plant_id", "left")
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")).withColumn("open", is_open))
    sums = months.join(usual, ["plant_id", "month"], "left").groupBy("plant_id", "measured_mwh").agg(
        F.coalesce(F.sum(F.when(F.col("open"), F.col("usual_mwh"))), F.lit(0)).cast(TOTAL_TYPE).alias("expected_mwh"),
        F.count_if(F.col("open") & F.col("usual_mwh").isNull()).alias("unknown_months"))
    total = F.bround(to_gwh(F.col("measured_mwh") + F.col("expected_mwh")), 1).cast(TOTAL_TYPE)
    return sums.select("plant_id", year.cast("int").alias("year"), "measured_mwh", "expected_mwh", "unknown_months", total.alias("outlook_gwh"))


YEAR_END_OUTLOOK_SQL = f"""
WITH m AS ({MONTHLY_BY_PLANT_SQL}),
y AS (SELECT max(year) AS year, (SELECT max(reading_date) FROM meter_readings) AS seen FROM m),
months AS (SELECT month, last_day(make_date((SELECT year FROM y), month, 1)) AS ends FROM range(1, 13) t(month)),
here AS (SELECT m.plant_id, sum(m.mwh) FILTER (WHERE ends <= (SELECT seen FROM y)) AS measured
         FROM m JOIN months USING (month) WHERE m.year = (SELECT year FROM y) GROUP BY 1),
usual AS (SELECT plant_id, month, round_even(CAST(sum(mwh) * 10 AS DOUBLE) / count(mwh), 0) / 10 AS mwh
          FROM m WHERE year < (SELECT year FROM y) AND mwh IS NOT NULL GROUP BY 1, 2),
open AS (SELECT h.plant_id, u.mwh FROM here h CROSS JOIN months o LEFT JOIN plant_units p ON p.plant_id = h.plant_id
         LEFT JOIN usual u ON u.plant_id = h.plant_id AND u.month = o.month
         WHERE o.ends > (SELECT seen FROM y) AND (p.owned_until IS NULL OR o.ends <= p.owned_until)),
sums AS (SELECT plant_id, sum(mwh) AS expected, count(*) FILTER (WHERE mwh IS NULL) AS unknown FROM open GROUP BY 1)
SELECT h.plant_id, (SELECT year FROM y) AS year, coalesce(h.measured, 0) AS measured_mwh, coalesce(s.expected, 0) AS expected_mwh,
       coalesce(s.unknown, 0) AS unknown_months,
       round_even(CAST(coalesce(h.measured, 0) + CAST(coalesce(s.expected, 0) AS DECIMAL(28,1)) AS DECIMAL(28,1)) * 0.001, 1) AS outlook_gwh
FROM here h LEFT JOIN sums s USING (plant_id) WHERE (SELECT max(ends) FROM months) > (SELECT seen FROM y)
"""
