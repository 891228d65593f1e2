"""Annual figures: GWh per fuel, plant and site, full years, totals, the
annual matrix and the plant ranking.

All annual GWh are sums of the mart's rounded monthly MWh, converted exactly
(times 0.001) and rounded half-even to 0.1.  Scalars such as the latest full
year are scalar subqueries, so each report stays one Spark query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.ordering import global_row_number
from wattline.functions.values import round_tenth, to_gwh
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL

GWH_TYPE = "decimal(18,1)"
TOTAL_GWH_TYPE = "decimal(28,1)"
EXACT_GWH_TYPE = "decimal(38,4)"


def annual_by_fuel(monthly: DataFrame) -> DataFrame:
    """GWh per year and fuel; unknown plants form the null fuel group."""
    return (monthly.groupBy("year", "fuel_type")
            .agg(round_tenth(to_gwh(F.sum("mwh")), GWH_TYPE).alias("gwh")))


def annual_by_plant(monthly: DataFrame, known_capacity_only: bool = False) -> DataFrame:
    """GWh per plant and year with name, fuel and capacity.

    Plants without capacity and unknown ids are kept with nulls unless
    ``known_capacity_only`` is set.
    """
    rows = monthly.where(F.col("capacity_mw").isNotNull()) if known_capacity_only else monthly
    annual = (rows.groupBy("plant_id", "year")
              .agg(round_tenth(to_gwh(F.sum("mwh")), GWH_TYPE).alias("gwh"),
                   F.first("plant_name").alias("plant_name"),
                   F.first("fuel_type").alias("fuel_type"),
                   F.first("capacity_mw").alias("capacity_mw")))
    return annual.select("plant_id", "year", "gwh", "plant_name", "fuel_type", "capacity_mw")


def full_years(monthly: DataFrame) -> DataFrame:
    """Years whose twelve months all have mart rows, from any plants.

    ``latest`` marks the greatest; ``label`` reads like ``Avg 2020-24``.  No
    full year gives no rows.
    """
    years = (monthly.groupBy("year").agg(F.count_distinct("month").alias("months"))
             .where(F.col("months") == 12).select("year"))
    first = years.select(F.min("year")).scalar()
    last = years.select(F.max("year")).scalar()
    label = F.concat(F.lit("Avg "), first.cast("string"), F.lit("-"),
                     F.substring(last.cast("string"), -2, 2))
    return years.select("year", (F.col("year") == last).alias("latest"), label.alias("label"))


def latest_full_year(monthly: DataFrame) -> Column:
    """The latest full year, as a scalar subquery (null without a full year)."""
    return full_years(monthly).select(F.max("year")).scalar()


def partial_years(monthly: DataFrame) -> DataFrame:
    """Each mart year, marked partial when it lacks some of its twelve months."""
    return (monthly.groupBy("year").agg(F.count_distinct("month").alias("months"))
            .select("year", (F.col("months") < 12).alias("partial")))


def latest_year_slice(monthly: DataFrame) -> DataFrame:
    """The mart rows of the latest full year."""
    return monthly.where(F.col("year") == latest_full_year(monthly))


def latest_year_total(monthly: DataFrame) -> DataFrame:
    """Fleet GWh in the latest full year, unknown plants included, not rounded."""
    return (latest_year_slice(monthly).groupBy("year")
            .agg(to_gwh(F.sum("mwh")).cast(EXACT_GWH_TYPE).alias("gwh")))


def annual_totals(annual: DataFrame) -> DataFrame:
    """Sums of rounded annual GWh per plant-year, plant, year and overall (one cube)."""
    cube = annual.cube("plant_id", "year").agg(
        F.sum("gwh").cast(TOTAL_GWH_TYPE).alias("gwh"), F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, "plant_year").when(F.col("_level") == 1, "plant")
             .when(F.col("_level") == 2, "year").otherwise("all"))
    return cube.select(level.alias("level"), "plant_id", "year", "gwh")


def year_span(annual: DataFrame) -> list[int]:
    """Every year from the first to the last of ``annual`` (the matrix columns)."""
    bounds = annual.agg(F.min("year"), F.max("year")).first()
    if bounds[0] is None:
        return []
    return list(range(bounds[0], bounds[1] + 1))


def annual_matrix(annual: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Plants as rows, ``gwh_YYYY`` columns and their total.

    A year without rows is 0; a year whose values are all null stays null and
    adds nothing to the total.
    """
    span = year_span(annual) if years is None else list(years)
    cells = [F.when(F.count_if(F.col("year") == y) > 0, F.max(F.when(F.col("year") == y, F.col("gwh"))))
             .otherwise(F.lit(0).cast(GWH_TYPE)).alias(f"gwh_{y}") for y in span]
    wide = annual.groupBy("plant_id").agg(
        F.first("plant_name").alias("plant_name"), F.first("fuel_type").alias("fuel_type"),
        F.first("capacity_mw").alias("capacity_mw"), *cells)
    total = sum((F.coalesce(F.col(f"gwh_{y}"), F.lit(0)).cast(TOTAL_GWH_TYPE) for y in span),
                F.lit(0).cast(TOTAL_GWH_TYPE))
    return wide.withColumn("total", total.cast(TOTAL_GWH_TYPE))


def rank_plants(annual: DataFrame, year: int | Column | None = None,
                monthly: DataFrame | None = None) -> DataFrame:
    """Plants by one year's GWh, largest first (a missing year counts as 0).

    ``year`` defaults to the latest full year of ``monthly``; ties go to the
    plant name in code-point order, nulls last, then the plant id.  The
    numbering is distributed (see :func:`global_row_number`).
    """
    if year is None:
        if monthly is None:
            raise ValueError("give a year or the monthly mart to find the latest full year")
        year_col = latest_full_year(monthly)
    elif isinstance(year, Column):
        year_col = year
    else:
        year_col = F.lit(year)
    per_plant = (annual.groupBy("plant_id")
                 .agg(F.first("plant_name").alias("plant_name"),
                      F.coalesce(F.max(F.when(F.col("year") == year_col, F.col("gwh"))),
                                 F.lit(0).cast(GWH_TYPE)).alias("gwh"))
                 .select("plant_id", "plant_name", year_col.cast("int").alias("year"), "gwh")
                 .where(F.col("year").isNotNull()))
    order = [F.col("gwh").desc(), F.col("plant_name").asc_nulls_last(), F.col("plant_id").asc()]
    ranked = global_row_number(per_plant, order, "rank")
    return ranked.select("plant_id", "plant_name", "year", "gwh", F.col("rank").cast("int"))


def annual_by_complex(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """GWh per site and year from its sub-units' rounded monthly output."""
    sites = plants.where(F.col("complex_id").isNotNull()).select("plant_id", "complex_id")
    rows = monthly.select("plant_id", "year", "mwh").join(small_side(sites), "plant_id")
    per_unit = rows.groupBy("complex_id", "year", "plant_id").agg(F.sum("mwh").alias("mwh"))
    return (per_unit.groupBy("complex_id", "year")
            .agg(round_tenth(to_gwh(F.sum("mwh")), GWH_TYPE).alias("gwh"),
                 F.count(F.lit(1)).alias("units")))


def run_summary(monthly: DataFrame) -> DataFrame:
    """Distinct plants, distinct months and lifetime GWh (not re-rounded) of the mart."""
    return monthly.agg(
        F.count_distinct("plant_id").alias("plants"),
        F.count_distinct("year", "month").alias("months"),
        to_gwh(F.sum("mwh")).cast(EXACT_GWH_TYPE).alias("gwh"))


MART = f"WITH monthly AS ({MONTHLY_BY_PLANT_SQL}),\n"

ANNUAL_BY_FUEL_SQL = MART + """
x AS (SELECT 1)
SELECT year, fuel_type, CAST(round_even(sum(mwh) * 0.001, 1) AS DECIMAL(18,1)) AS gwh
FROM monthly GROUP BY year, fuel_type
"""

ANNUAL_BY_PLANT_CTE = """
annual AS (
  SELECT plant_id, year, CAST(round_even(sum(mwh) * 0.001, 1) AS DECIMAL(18,1)) AS gwh,
         any_value(plant_name) AS plant_name, any_value(fuel_type) AS fuel_type,
         any_value(capacity_mw) AS capacity_mw
  FROM monthly GROUP BY plant_id, year),
full_years AS (
  SELECT year FROM monthly GROUP BY year HAVING count(DISTINCT month) = 12)
"""

ANNUAL_BY_PLANT_SQL = MART + ANNUAL_BY_PLANT_CTE + "SELECT * FROM annual"

FULL_YEARS_SQL = MART + ANNUAL_BY_PLANT_CTE + """
SELECT year, year = (SELECT max(year) FROM full_years) AS latest,
       'Avg ' || CAST((SELECT min(year) FROM full_years) AS VARCHAR) || '-'
       || right(CAST((SELECT max(year) FROM full_years) AS VARCHAR), 2) AS label
FROM full_years
"""

PARTIAL_YEARS_SQL = MART + """
x AS (SELECT 1)
SELECT year, count(DISTINCT month) < 12 AS partial FROM monthly GROUP BY year
"""

LATEST_YEAR_SLICE_SQL = MART + ANNUAL_BY_PLANT_CTE + """
SELECT * FROM monthly WHERE year = (SELECT max(year) FROM full_years)
"""

LATEST_YEAR_TOTAL_SQL = MART + ANNUAL_BY_PLANT_CTE + """
SELECT year, CAST(sum(mwh) * 0.001 AS DECIMAL(38,4)) AS gwh
FROM monthly WHERE year = (SELECT max(year) FROM full_years) GROUP BY year
"""

ANNUAL_TOTALS_SQL = MART + ANNUAL_BY_PLANT_CTE + """
SELECT CASE grouping(plant_id, year) WHEN 0 THEN 'plant_year' WHEN 1 THEN 'plant'
            WHEN 2 THEN 'year' ELSE 'all' END AS level,
       plant_id, year, CAST(sum(gwh) AS DECIMAL(28,1)) AS gwh
FROM annual GROUP BY CUBE (plant_id, year)
"""

RANK_PLANTS_SQL = MART + ANNUAL_BY_PLANT_CTE + """
SELECT plant_id, plant_name, year, gwh,
       CAST(row_number() OVER (ORDER BY gwh DESC, plant_name NULLS LAST, plant_id) AS INTEGER) AS rank
FROM (SELECT plant_id, any_value(plant_name) AS plant_name,
             CAST((SELECT max(year) FROM full_years) AS INTEGER) AS year,
             coalesce(max(CASE WHEN year = (SELECT max(year) FROM full_years) THEN gwh END),
                      CAST(0 AS DECIMAL(18,1))) AS gwh
      FROM annual GROUP BY plant_id) t
WHERE year IS NOT NULL
"""

ANNUAL_BY_COMPLEX_SQL = MART + """
x AS (SELECT 1)
SELECT u.complex_id, m.year, CAST(round_even(sum(m.mwh) * 0.001, 1) AS DECIMAL(18,1)) AS gwh,
       count(DISTINCT m.plant_id) AS units
FROM monthly m JOIN plant_units u ON m.plant_id = u.plant_id
WHERE u.complex_id IS NOT NULL
GROUP BY u.complex_id, m.year
"""

RUN_SUMMARY_SQL = MART + """
x AS (SELECT 1)
SELECT count(DISTINCT plant_id) AS plants, count(DISTINCT (year, month)) AS months,
       CAST(sum(mwh) * 0.001 AS DECIMAL(38,4)) AS gwh
FROM monthly
"""


def annual_matrix_sql(years: list[int]) -> str:
    cells = ",\n".join(
        f"  CASE WHEN count(*) FILTER (WHERE year = {y}) > 0 THEN max(CASE WHEN year = {y} THEN gwh END) "
        f"ELSE CAST(0 AS DECIMAL(18,1)) END AS gwh_{y}"
        for y in years)
    total = " + ".join(f"CAST(coalesce(gwh_{y}, 0) AS DECIMAL(28,1))" for y in years)
    return MART + ANNUAL_BY_PLANT_CTE + f"""
SELECT *, CAST({total} AS DECIMAL(28,1)) AS total FROM (
SELECT plant_id, any_value(plant_name) AS plant_name, any_value(fuel_type) AS fuel_type,
       any_value(capacity_mw) AS capacity_mw,
{cells}
FROM annual GROUP BY plant_id) t
"""


# The stored history spans 2019 to 2025.
ANNUAL_MATRIX_SQL = annual_matrix_sql(list(range(2019, 2026)))

ANNUAL_BY_PLANT_KNOWN_CAPACITY_SQL = MART + ANNUAL_BY_PLANT_CTE + "SELECT * FROM annual WHERE capacity_mw IS NOT NULL"
