"""Reconciliation of metered GWh with published annual figures.

Published figures come in editions; the latest edition of each (year, fuel)
stands, even when it withholds the figure.  The metered side is the annual
GWh per fuel from the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.values import half_even_percent, strip_space
from wattline.operators.annual import ANNUAL_BY_PLANT_CTE
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL

# Band edges in GWh: beyond WIDE is low or high, within CLOSE is close.
WIDE_GWH = 50
CLOSE_GWH = 10


def reported_figures(nested: DataFrame) -> DataFrame:
    """Flattens ``year`` plus a ``figures`` map (fuel to GWh) into one row per year and fuel."""
    return nested.select(F.col("year").cast("int").alias("year"),
                         F.explode("figures").alias("fuel_type", "reported_gwh")).select(
        "year", "fuel_type", F.col("reported_gwh").cast("decimal(18,1)").alias("reported_gwh"))


def reported_latest(published: DataFrame) -> DataFrame:
    """One figure per year and fuel (fuel names trimmed): the highest edition's."""
    rows = published.withColumn("fuel_type", strip_space(F.col("fuel_type")))
    return rows.groupBy("year", "fuel_type").agg(
        F.max_by("reported_gwh", "edition").alias("reported_gwh"),
        F.max("edition").alias("edition"))


def reconcile(annual_fuel: DataFrame, reported: DataFrame) -> DataFrame:
    """Metered minus published GWh per reported figure, and the gap in percent.

    A fuel without metered output counts 0.0; the percentage is null on a zero
    or missing base.
    """
    actual = annual_fuel.select("year", "fuel_type", F.col("gwh").alias("actual_gwh"))
    # Both sides have one row per year and fuel: a few dozen rows.
    joined = reported.join(F.broadcast(actual), ["year", "fuel_type"], "left")
    actual_gwh = F.coalesce(F.col("actual_gwh"), F.lit(0).cast("decimal(18,1)"))
    diff = (actual_gwh - F.col("reported_gwh")).cast("decimal(19,1)")
    pct = half_even_percent(diff, F.col("reported_gwh"), 1)
    return joined.select("year", "fuel_type", "reported_gwh", actual_gwh.alias("actual_gwh"),
                         diff.alias("diff_gwh"), pct.alias("diff_pct"))


def band_of(diff) -> F.Column:
    return (F.when(diff < -WIDE_GWH, "low").when(diff > WIDE_GWH, "high")
            .when(F.abs(diff) < CLOSE_GWH, "close").when(diff.isNotNull(), "none"))


def variance_band(reconciled: DataFrame) -> DataFrame:
    """Bands each difference: low below -50 GWh, high above 50, close within 10, else none."""
    return reconciled.select("year", "fuel_type", "diff_gwh", band_of(F.col("diff_gwh")).alias("band"))


def variance_review(reconciled: DataFrame, bounds: DataFrame) -> DataFrame:
    """Fuels whose gap has the wrong sign, or lies outside its expected range, in every year."""
    rows = reconciled.where(F.col("diff_gwh").isNotNull()).join(F.broadcast(bounds), "fuel_type")
    low, high, diff = F.col("low_gwh"), F.col("high_gwh"), F.col("diff_gwh")
    outside = (low.isNotNull() & (diff < low)) | (high.isNotNull() & (diff > high))
    sign = F.when(high.isNotNull() & (high <= 0), "negative").when(low.isNotNull() & (low >= 0), "positive")
    graded = rows.select("fuel_type", outside.alias("outside"), sign.alias("sign"),
                         (diff >= 0).alias("not_negative"), (diff <= 0).alias("not_positive"))
    summary = graded.groupBy("fuel_type").agg(
        F.count(F.lit(1)).alias("years"), F.count_if("outside").alias("outside"),
        F.first("sign").alias("sign"), F.bool_and("not_negative").alias("all_not_negative"),
        F.bool_and("not_positive").alias("all_not_positive"))
    wrong = (F.when(F.col("sign") == "negative", F.col("all_not_negative"))
             .when(F.col("sign") == "positive", F.col("all_not_positive")).otherwise(F.lit(False)))
    return summary.select("fuel_type", "years", "outside", wrong.alias("wrong_sign"),
                          (wrong | (F.col("outside") == F.col("years"))).alias("flagged"))


REPORTED_LATEST_CTE = """
reported AS (
  SELECT year, trim(fuel_type, ' \t\n\r') AS fuel_type,
         arg_max(reported_gwh, edition) AS reported_gwh, max(edition) AS edition
  FROM published_output GROUP BY year, trim(fuel_type, ' \t\n\r'))
"""

REPORTED_LATEST_SQL = "WITH" + REPORTED_LATEST_CTE + "SELECT * FROM reported"

RECONCILE_CTE = f"WITH monthly AS ({MONTHLY_BY_PLANT_SQL}),\n" + ANNUAL_BY_PLANT_CTE + "," \
    + REPORTED_LATEST_CTE + """,
by_fuel AS (SELECT year, fuel_type, CAST(round_even(sum(mwh) * 0.001, 1) AS DECIMAL(18,1)) AS gwh
            FROM monthly GROUP BY year, fuel_type),
reconciled AS (
  SELECT r.year, r.fuel_type, r.reported_gwh,
         coalesce(f.gwh, CAST(0 AS DECIMAL(18,1))) AS actual_gwh,
         CAST(coalesce(f.gwh, 0) - r.reported_gwh AS DECIMAL(19,1)) AS diff_gwh,
         CASE WHEN r.reported_gwh <> 0 THEN round_even(
           CAST(CAST(coalesce(f.gwh, 0) - r.reported_gwh AS DECIMAL(19,1)) AS DOUBLE)
           / CAST(r.reported_gwh AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 END AS diff_pct
  FROM reported r LEFT JOIN by_fuel f ON r.year = f.year AND r.fuel_type = f.fuel_type)
"""

RECONCILE_SQL = RECONCILE_CTE + "SELECT * FROM reconciled"

VARIANCE_BAND_SQL = RECONCILE_CTE + """
SELECT year, fuel_type, diff_gwh,
       CASE WHEN diff_gwh < -50 THEN 'low' WHEN diff_gwh > 50 THEN 'high'
            WHEN abs(diff_gwh) < 10 THEN 'close' WHEN diff_gwh IS NOT NULL THEN 'none' END AS band
FROM reconciled
"""

VARIANCE_REVIEW_SQL = RECONCILE_CTE + """,
graded AS (
  SELECT r.fuel_type, r.diff_gwh, b.low_gwh, b.high_gwh,
         (b.low_gwh IS NOT NULL AND r.diff_gwh < b.low_gwh)
           OR (b.high_gwh IS NOT NULL AND r.diff_gwh > b.high_gwh) AS outside,
         CASE WHEN b.high_gwh <= 0 THEN 'negative' WHEN b.low_gwh >= 0 THEN 'positive' END AS sign
  FROM reconciled r JOIN gap_bounds b ON r.fuel_type = b.fuel_type
  WHERE r.diff_gwh IS NOT NULL),
summary AS (
  SELECT fuel_type, count(*) AS years, count(*) FILTER (WHERE outside) AS outside,
         any_value(sign) AS sign, bool_and(diff_gwh >= 0) AS nn, bool_and(diff_gwh <= 0) AS np
  FROM graded GROUP BY fuel_type)
SELECT fuel_type, years, outside,
       CASE WHEN sign = 'negative' THEN nn WHEN sign = 'positive' THEN np ELSE false END AS wrong_sign,
       (CASE WHEN sign = 'negative' THEN nn WHEN sign = 'positive' THEN np ELSE false END)
         OR outside = years AS flagged
FROM summary
"""
