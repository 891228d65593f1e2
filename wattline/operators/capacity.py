"""Capacity, capacity factors and the dashboard's headline figures.

A capacity factor compares a plant's rounded annual GWh with what its
installed MW could produce in a year of ``hours`` (8,760 by default, leap
years too).  A full year without rows scores 0, so a sold plant's later years
lower its average.  A year whose values are all null is unknown: its factor is
null and does not count in the average.  A plant without capacity gets null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import HOURS_PER_YEAR, capacity_factor as factor_of, half_even_percent, to_gwh
from wattline.operators import annual as annual_ops
from wattline.operators.annual import ANNUAL_BY_PLANT_CTE, EXACT_GWH_TYPE, GWH_TYPE, TOTAL_GWH_TYPE
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL

TOTAL_MWH_TYPE = "decimal(28,1)"


def installed_capacity(plants: DataFrame) -> DataFrame:
    """Sum of known capacities over all listed plants, sold ones included."""
    return plants.agg(
        F.sum("capacity_mw").cast("decimal(20,2)").alias("capacity_mw"),
        F.count(F.lit(1)).alias("plants"),
        F.count_if(F.col("capacity_mw").isNull()).alias("unknown"))


def calendar_hours(year: F.Column) -> F.Column:
    """Hours in a calendar year: 8,784 in leap years, else 8,760."""
    return F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1))) * 24


def capacity_factor(monthly: DataFrame, plants: DataFrame,
                    hours: int | None = HOURS_PER_YEAR) -> DataFrame:
    """One row per listed plant with mart rows and per full year.

    ``hours`` is the length of a year in hours (8,760 by default, leap years
    too); ``None`` uses each year's calendar hours.  The full years are a
    short calendar list, attached to each plant as an array and exploded, so
    the plant table is never crossed with another table.
    """
    annual = annual_ops.annual_by_plant(monthly)
    listed = annual.join(small_side(plants.select("plant_id")), "plant_id", "left_semi")
    per_plant = listed.groupBy("plant_id").agg(F.first("capacity_mw").alias("capacity_mw"))
    years = annual_ops.full_years(monthly).select(F.sort_array(F.collect_list("year"))).scalar()
    grid = per_plant.select("plant_id", "capacity_mw", F.explode(years).alias("year"))
    stored = annual.select("plant_id", "year", "gwh", F.lit(True).alias("has_rows"))
    joined = grid.join(stored, ["plant_id", "year"], "left")
    gwh = F.when(F.col("has_rows"), F.col("gwh")).otherwise(F.lit(0).cast(GWH_TYPE))
    year_hours = calendar_hours(F.col("year")) if hours is None else hours
    return joined.select("plant_id", F.col("year").cast("int").alias("year"), gwh.alias("gwh"),
                         factor_of(gwh, F.col("capacity_mw"), year_hours).alias("factor"))


def average_capacity_factor(factors: DataFrame) -> DataFrame:
    """Half-even mean of each plant's rounded yearly factors, ignoring nulls."""
    return factors.groupBy("plant_id").agg(
        F.rint(F.avg("factor")).cast("bigint").alias("avg_factor"),
        F.count("factor").alias("years"))


def capacity_factor_matrix(factors: DataFrame, plants: DataFrame) -> DataFrame:
    """Plants as rows; ``factor_YYYY`` per full year and ``avg_factor``."""
    years = sorted(r.year for r in factors.select("year").distinct().collect())
    cells = [F.max(F.when(F.col("year") == y, F.col("factor"))).alias(f"factor_{y}") for y in years]
    wide = factors.groupBy("plant_id").agg(*cells, F.rint(F.avg("factor")).cast("bigint")
                                           .alias("avg_factor"))
    names = plants.select("plant_id", "plant_name")
    return (wide.join(small_side(names), "plant_id", "left")
            .select("plant_id", "plant_name", *[f"factor_{y}" for y in years], "avg_factor"))


def top_plant(monthly: DataFrame, hours: int = HOURS_PER_YEAR) -> DataFrame:
    """The largest plant of the latest full year, with a factor from unrounded GWh.

    Ties go to the plant name in code-point order (nulls last), then the
    smaller id; the factor is 0 without a positive capacity.
    """
    rows = annual_ops.latest_year_slice(monthly)
    per_plant = rows.groupBy("year", "plant_id").agg(
        to_gwh(F.sum("mwh")).cast(EXACT_GWH_TYPE).alias("gwh"),
        F.first("plant_name").alias("plant_name"), F.first("capacity_mw").alias("capacity_mw"))
    top = per_plant.orderBy(F.col("gwh").desc(), F.col("plant_name").asc_nulls_last(),
                            F.col("plant_id").asc()).limit(1)
    factor = F.coalesce(factor_of(F.col("gwh"), F.col("capacity_mw"), hours), F.lit(0).cast("bigint"))
    return top.select(F.col("year").cast("int"), "plant_id", "plant_name", "gwh", "capacity_mw",
                      factor.alias("factor"))


def top_fuel(monthly: DataFrame) -> DataFrame:
    """The fuel with the most output in the latest full year and its whole-percent share."""
    rows = annual_ops.latest_year_slice(monthly)
    total = rows.select(F.sum("mwh")).scalar()
    fuels = (rows.where(F.col("fuel_type").isNotNull()).groupBy("year", "fuel_type")
             .agg(F.sum("mwh").cast(TOTAL_MWH_TYPE).alias("mwh")))
    top = fuels.orderBy(F.col("mwh").desc(), F.col("fuel_type").asc()).limit(1)
    return top.select(F.col("year").cast("int"), "fuel_type", "mwh",
                      half_even_percent(F.col("mwh"), total).alias("share"))


def fuel_share_by_year(monthly: DataFrame) -> DataFrame:
    """Each fuel's share of the fleet's output in every full year, to 0.1 percent."""
    years = annual_ops.full_years(monthly).select("year")
    rows = monthly.join(F.broadcast(years), "year", "left_semi")
    totals = rows.groupBy("year").agg(F.sum("mwh").alias("total"))
    fuels = (rows.where(F.col("fuel_type").isNotNull()).groupBy("year", "fuel_type")
             .agg(F.sum("mwh").cast(TOTAL_MWH_TYPE).alias("mwh")))
    # One total per full year: a calendar-bounded table.
    joined = fuels.join(F.broadcast(totals), "year")
    return joined.select("year", "fuel_type", "mwh", half_even_percent(F.col("mwh"), F.col("total"), 1).alias("share"))


def headline_metrics(readings: DataFrame, monthly: DataFrame, plants: DataFrame,
                     hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Six dashboard figures in one row; no row without a full year.

    Every figure is a one-row aggregate attached as a scalar subquery.
    """
    from wattline.operators.quality import coverage

    latest = annual_ops.latest_year_total(monthly)
    capacity = installed_capacity(plants).select("capacity_mw").scalar()
    plant_count = monthly.select(F.count_distinct("plant_id")).scalar()
    top = top_plant(monthly, hours)
    fuel = top_fuel(monthly)
    cover = coverage(readings)
    return latest.select(
        capacity.alias("capacity_mw"), "year", "gwh", plant_count.alias("plants"),
        top.select("plant_name").scalar().alias("top_plant"),
        top.select("gwh").scalar().alias("top_plant_gwh"),
        top.select("capacity_mw").scalar().alias("top_plant_mw"),
        top.select("factor").scalar().alias("top_plant_factor"),
        fuel.select("fuel_type").scalar().alias("top_fuel"),
        fuel.select("share").scalar().alias("top_fuel_share"),
        cover.select("label").scalar().alias("range"),
        cover.select("rows").scalar().alias("rows"))


def implausible_output(monthly: DataFrame) -> DataFrame:
    """Plant-months above capacity times 24 hours times the days of the month."""
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    limit = (F.col("capacity_mw") * (days * 24).cast("decimal(10,0)")).cast("decimal(20,2)")
    flagged = (monthly.where(F.col("capacity_mw").isNotNull())
               .select("plant_id", "period", "mwh", "capacity_mw", limit.alias("limit_mwh")))
    return flagged.where(F.col("mwh") > F.col("limit_mwh"))


def low_output_plants(monthly: DataFrame, plants: DataFrame, max_factor: int = 5) -> DataFrame:
    """Dormant plants: average factor at most ``max_factor``, with lifetime and best-year share."""
    annual = annual_ops.annual_by_plant(monthly)
    averages = average_capacity_factor(capacity_factor(monthly, plants))
    low = averages.where(F.col("avg_factor").isNotNull() & (F.col("avg_factor") <= max_factor))
    lifetime = annual.groupBy("plant_id").agg(
        F.first("plant_name").alias("plant_name"),
        F.sum("gwh").cast(TOTAL_GWH_TYPE).alias("lifetime_gwh"),
        F.min_by(F.struct("year", "gwh"), F.when(F.col("gwh").isNotNull(), F.struct(-F.col("gwh"), F.col("year")))).alias("best"))
    joined = low.join(lifetime, "plant_id")
    share = F.when(F.col("lifetime_gwh") != 0,
                   F.col("best.gwh").cast("double") / F.col("lifetime_gwh").cast("double") * 100.0)
    return joined.select("plant_id", "plant_name", "avg_factor", "lifetime_gwh",
                         F.col("best.year").cast("int").alias("best_year"), share.alias("best_share"))


MART = f"WITH monthly AS ({MONTHLY_BY_PLANT_SQL}),\n" + ANNUAL_BY_PLANT_CTE

INSTALLED_CAPACITY_SQL = """
SELECT CAST(sum(capacity_mw) AS DECIMAL(20,2)) AS capacity_mw, count(*) AS plants,
       count(*) FILTER (WHERE capacity_mw IS NULL) AS unknown
FROM plant_units
"""

CAPACITY_FACTOR_CTE = """,
factors AS (
  SELECT p.plant_id, CAST(y.year AS INTEGER) AS year,
         CASE WHEN a.plant_id IS NULL THEN CAST(0 AS DECIMAL(18,1)) ELSE a.gwh END AS gwh,
         CASE WHEN p.capacity_mw IS NOT NULL AND p.capacity_mw <> 0 THEN CAST(round_even(
           CAST(CASE WHEN a.plant_id IS NULL THEN 0 ELSE a.gwh END AS DOUBLE) * 1000.0 / (CAST(p.capacity_mw AS DOUBLE) * 8760.0) * 100.0, 0)
           AS BIGINT) END AS factor
  FROM (SELECT DISTINCT a.plant_id, a.capacity_mw FROM annual a JOIN plant_units u ON a.plant_id = u.plant_id) p
  CROSS JOIN full_years y
  LEFT JOIN annual a ON a.plant_id = p.plant_id AND a.year = y.year)
"""

CAPACITY_FACTOR_SQL = MART + CAPACITY_FACTOR_CTE + "SELECT * FROM factors"

AVERAGE_CAPACITY_FACTOR_SQL = MART + CAPACITY_FACTOR_CTE + """
SELECT plant_id, CAST(round_even(avg(factor), 0) AS BIGINT) AS avg_factor, count(factor) AS years
FROM factors GROUP BY plant_id
"""

TOP_PLANT_SQL = MART + """,
latest AS (SELECT plant_id, year, CAST(sum(mwh) * 0.001 AS DECIMAL(38,4)) AS gwh,
                  any_value(plant_name) AS plant_name, any_value(capacity_mw) AS capacity_mw
           FROM monthly WHERE year = (SELECT max(year) FROM full_years) GROUP BY plant_id, year)
SELECT CAST(year AS INTEGER) AS year, plant_id, plant_name, gwh, capacity_mw,
       coalesce(CASE WHEN capacity_mw IS NOT NULL AND capacity_mw <> 0 THEN CAST(round_even(
         CAST(gwh AS DOUBLE) * 1000.0 / (CAST(capacity_mw AS DOUBLE) * 8760.0) * 100.0, 0) AS BIGINT) END,
         0) AS factor
FROM latest ORDER BY gwh DESC, plant_name NULLS LAST, plant_id LIMIT 1
"""

TOP_FUEL_SQL = MART + """,
latest AS (SELECT * FROM monthly WHERE year = (SELECT max(year) FROM full_years)),
fuels AS (SELECT year, fuel_type, CAST(sum(mwh) AS DECIMAL(28,1)) AS mwh FROM latest
          WHERE fuel_type IS NOT NULL GROUP BY year, fuel_type)
SELECT CAST(year AS INTEGER) AS year, fuel_type, mwh,
       CAST(CASE WHEN (SELECT sum(mwh) FROM latest) <> 0 THEN round_even(
         CAST(mwh AS DOUBLE) / CAST((SELECT sum(mwh) FROM latest) AS DOUBLE) * 100.0, 0) END AS BIGINT) AS share
FROM fuels ORDER BY mwh DESC, fuel_type LIMIT 1
"""

FUEL_SHARE_BY_YEAR_SQL = MART + """,
rows AS (SELECT * FROM monthly WHERE year IN (SELECT year FROM full_years)),
totals AS (SELECT year, sum(mwh) AS total FROM rows GROUP BY year)
SELECT f.year, f.fuel_type, f.mwh,
       CASE WHEN t.total <> 0 THEN round_even(CAST(f.mwh AS DOUBLE) / CAST(t.total AS DOUBLE) * 100.0 * 10.0, 0)
            / 10.0 END AS share
FROM (SELECT year, fuel_type, CAST(sum(mwh) AS DECIMAL(28,1)) AS mwh FROM rows
      WHERE fuel_type IS NOT NULL GROUP BY year, fuel_type) f JOIN totals t ON f.year = t.year
"""

IMPLAUSIBLE_OUTPUT_SQL = MART + """
SELECT plant_id, period, mwh, capacity_mw, limit_mwh FROM (
  SELECT plant_id, period, mwh, capacity_mw,
         CAST(capacity_mw * (24 * day(last_day(make_date(year, month, 1)))) AS DECIMAL(20,2)) AS limit_mwh
  FROM monthly WHERE capacity_mw IS NOT NULL) t
WHERE mwh > limit_mwh
"""

LOW_OUTPUT_PLANTS_SQL = MART + CAPACITY_FACTOR_CTE + """,
averages AS (SELECT plant_id, CAST(round_even(avg(factor), 0) AS BIGINT) AS avg_factor
             FROM factors GROUP BY plant_id),
lifetime AS (SELECT plant_id, any_value(plant_name) AS plant_name,
                    CAST(sum(gwh) AS DECIMAL(28,1)) AS lifetime_gwh,
                    arg_min(year, (-gwh, year)) AS best_year, arg_min(gwh, (-gwh, year)) AS best_gwh
             FROM annual GROUP BY plant_id)
SELECT a.plant_id, l.plant_name, a.avg_factor, l.lifetime_gwh, CAST(l.best_year AS INTEGER) AS best_year,
       CASE WHEN l.lifetime_gwh <> 0 THEN CAST(l.best_gwh AS DOUBLE) / CAST(l.lifetime_gwh AS DOUBLE) * 100.0
       END AS best_share
FROM averages a JOIN lifetime l ON a.plant_id = l.plant_id
WHERE a.avg_factor IS NOT NULL AND a.avg_factor <= 5
"""

HEADLINE_METRICS_SQL = MART + """,
latest AS (SELECT * FROM monthly WHERE year = (SELECT max(year) FROM full_years)),
plant_year AS (SELECT plant_id, CAST(sum(mwh) * 0.001 AS DECIMAL(38,4)) AS gwh,
                      any_value(plant_name) AS plant_name, any_value(capacity_mw) AS capacity_mw
               FROM latest GROUP BY plant_id),
top_plant AS (SELECT plant_name, gwh, capacity_mw,
                     coalesce(CASE WHEN capacity_mw IS NOT NULL AND capacity_mw <> 0 THEN CAST(round_even(
                       CAST(gwh AS DOUBLE) * 1000.0 / (CAST(capacity_mw AS DOUBLE) * 8760.0) * 100.0, 0)
                       AS BIGINT) END, 0) AS factor
              FROM plant_year ORDER BY gwh DESC, plant_name NULLS LAST, plant_id LIMIT 1),
fuels AS (SELECT fuel_type, CAST(sum(mwh) AS DECIMAL(28,1)) AS mwh FROM latest
          WHERE fuel_type IS NOT NULL GROUP BY fuel_type),
top_fuel AS (SELECT fuel_type,
                    CAST(CASE WHEN (SELECT sum(mwh) FROM latest) <> 0 THEN round_even(
                      CAST(mwh AS DOUBLE) / CAST((SELECT sum(mwh) FROM latest) AS DOUBLE) * 100.0, 0) END
                      AS BIGINT) AS share
             FROM fuels ORDER BY mwh DESC, fuel_type LIMIT 1)
SELECT (SELECT CAST(sum(capacity_mw) AS DECIMAL(20,2)) FROM plant_units) AS capacity_mw,
       CAST(l.year AS INTEGER) AS year, l.gwh,
       (SELECT count(DISTINCT plant_id) FROM monthly) AS plants,
       (SELECT plant_name FROM top_plant) AS top_plant,
       (SELECT gwh FROM top_plant) AS top_plant_gwh,
       (SELECT capacity_mw FROM top_plant) AS top_plant_mw,
       (SELECT factor FROM top_plant) AS top_plant_factor,
       (SELECT fuel_type FROM top_fuel) AS top_fuel,
       (SELECT share FROM top_fuel) AS top_fuel_share,
       (SELECT strftime(min(reading_date), '%b %Y') || ' - ' || strftime(max(reading_date), '%b %Y')
        FROM meter_readings) AS range,
       (SELECT count(*) FROM meter_readings) AS rows
FROM (SELECT year, CAST(sum(mwh) * 0.001 AS DECIMAL(38,4)) AS gwh FROM latest GROUP BY year) l
"""
