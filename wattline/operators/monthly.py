"""Monthly reports built on the mart: fleet and fuel totals, the ordered
report, the wide chart table and site roll-ups.

Each report sums the mart's rounded monthly values, so totals agree across
reports.  Orderings are explicit and total: code-point order of names, nulls
last, then the plant id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.ordering import global_row_number
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL

TOTAL_MWH_TYPE = "decimal(28,1)"


def monthly_total(monthly: DataFrame) -> DataFrame:
    """Fleet MWh per month, unknown plants and plants without capacity included."""
    totals = monthly.groupBy("period").agg(F.sum("mwh").cast(TOTAL_MWH_TYPE).alias("mwh"))
    # One row per calendar month of history: the window's single partition is
    # bounded by the calendar, not by the data volume.
    return totals.withColumn("position", F.row_number().over(Window.orderBy("period")).cast("int"))


def monthly_by_fuel(monthly: DataFrame) -> DataFrame:
    """MWh per month and fuel; unknown plants form the null fuel group."""
    totals = (monthly.groupBy("period", "fuel_type")
              .agg(F.sum("mwh").cast(TOTAL_MWH_TYPE).alias("mwh")))
    # Bounded by months times fuels.
    order = Window.orderBy(F.col("period"), F.col("fuel_type").asc_nulls_last())
    return totals.withColumn("position", F.row_number().over(order).cast("int"))


def by_plant_report(monthly: DataFrame) -> DataFrame:
    """The mart as a report, numbered by period, plant name (code points, nulls last), plant id."""
    rows = monthly.select("period", "plant_name", "plant_id", "fuel_type", "capacity_mw",
                          "location", "mwh")
    order = [F.col("period").asc(), F.col("plant_name").asc_nulls_last(), F.col("plant_id").asc()]
    numbered = global_row_number(rows, order, "position")
    return numbered.select("position", "period", "plant_name", "plant_id", "fuel_type",
                           "capacity_mw", "location", "mwh")


# Plant columns in one block of the wide table.
WIDE_PLANTS = 200


def monthly_wide(monthly: DataFrame, plants_per_block: int = WIDE_PLANTS) -> DataFrame:
    """Months as rows and plants as columns in name order, gaps as 0, for any number of plants.

    Plants are numbered by name (nulls last) and id and put into blocks.  A row
    holds one block and month: ``plants`` names the block's columns ``p001``,
    ``p002``, ... in order, as name and id, so repeated names stay apart.
    """
    dims = monthly.select("plant_id", "plant_name").distinct()
    order = [F.col("plant_name").asc_nulls_last(), F.col("plant_id").asc()]
    place = F.col("position") - 1
    numbered = global_row_number(dims, order).select(
        "plant_id", F.floor(place / plants_per_block).alias("block"), (place % plants_per_block).alias("slot"),
        F.concat(F.coalesce("plant_name", F.lit("unknown")), F.lit(" ["), F.col("plant_id").cast("string"), F.lit("]"))
        .alias("label"))
    # At most `plants_per_block` labels, and as many months as the calendar has.
    labels = F.transform(F.array_sort(F.collect_list(F.struct("slot", "label"))), lambda x: x["label"])
    months = monthly.select(F.array_sort(F.collect_set("period"))).scalar()
    blocks = numbered.groupBy("block").agg(labels.alias("plants")).withColumn("period", F.explode(months))
    cells = (monthly.select("period", "plant_id", "mwh").join(numbered.drop("label"), "plant_id")
             .groupBy("block", "period").pivot("slot", list(range(plants_per_block))).agg(F.first("mwh")))
    names = {str(k): f"p{k + 1:03d}" for k in range(plants_per_block)}
    return blocks.join(cells.withColumnsRenamed(names), ["block", "period"], "left").fillna(0, list(names.values()))


def complex_rollup(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Sum of the sub-units of each site per month.

    A mart row is unique per plant and month, so counting rows in a
    (site, period) group counts its distinct plants.
    """
    sites = plants.where(F.col("complex_id").isNotNull()).select("plant_id", "complex_id")
    rows = monthly.select("plant_id", "period", "mwh").join(small_side(sites), "plant_id")
    return (rows.groupBy("complex_id", "period")
            .agg(F.sum("mwh").cast(TOTAL_MWH_TYPE).alias("mwh"),
                 F.count(F.lit(1)).alias("units")))


MART = f"WITH monthly AS ({MONTHLY_BY_PLANT_SQL})\n"

MONTHLY_TOTAL_SQL = MART + """
SELECT period, CAST(sum(mwh) AS DECIMAL(28,1)) AS mwh,
       CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS position
FROM monthly GROUP BY period
"""

MONTHLY_BY_FUEL_SQL = MART + """
SELECT period, fuel_type, CAST(sum(mwh) AS DECIMAL(28,1)) AS mwh,
       CAST(row_number() OVER (ORDER BY period, fuel_type NULLS LAST) AS INTEGER) AS position
FROM monthly GROUP BY period, fuel_type
"""

BY_PLANT_REPORT_SQL = MART + """
SELECT row_number() OVER (ORDER BY period, plant_name NULLS LAST, plant_id) AS position,
       period, plant_name, plant_id, fuel_type, capacity_mw, location, mwh
FROM monthly
"""

COMPLEX_ROLLUP_SQL = MART + """
SELECT u.complex_id, m.period, CAST(sum(m.mwh) AS DECIMAL(28,1)) AS mwh,
       count(DISTINCT m.plant_id) AS units
FROM monthly m JOIN plant_units u ON m.plant_id = u.plant_id
WHERE u.complex_id IS NOT NULL
GROUP BY u.complex_id, m.period
"""
