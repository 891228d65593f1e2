"""Seasonal profiles and the dashboard's colour-scale scores.

The profile is each plant's mean rounded monthly MWh per calendar month over
the years that have that month (part-months included), rounded half-even to
a whole number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.ordering import global_row_number
from wattline.functions.values import round_tenth, to_gwh
from wattline.operators.annual import ANNUAL_BY_PLANT_CTE
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL

MONTHS = list(range(1, 13))


def seasonality(monthly: DataFrame) -> DataFrame:
    """Mean monthly MWh per plant and calendar month, with the number of years averaged."""
    return monthly.groupBy("plant_id", "month").agg(
        F.bround(F.avg("mwh"), 0).cast("bigint").alias("mwh_mean"),
        F.count("mwh").alias("years"))


def typical_year(seasonal: DataFrame) -> DataFrame:
    """A plant's typical-year GWh: its monthly means summed, in GWh to 0.1."""
    return seasonal.groupBy("plant_id").agg(
        round_tenth(to_gwh(F.sum("mwh_mean").cast("decimal(20,0)"))).alias("gwh"))


def align_seasonality(seasonal: DataFrame, ranking: DataFrame, plants: DataFrame) -> DataFrame:
    """The profile of ranked plants only, in ranking order, with name and fuel."""
    ranked = ranking.select("plant_id", "rank", "plant_name")
    fuels = plants.select("plant_id", "fuel_type")
    rows = (seasonal.join(ranked, "plant_id")
            .join(small_side(fuels), "plant_id", "left"))
    return (rows.select("rank", "plant_id", "plant_name", "fuel_type", "month", "mwh_mean")
            .orderBy("rank", "month"))


def seasonality_matrix(seasonal: DataFrame, plants: DataFrame) -> DataFrame:
    """Plants as rows and ``m01`` to ``m12`` as columns of mean MWh, gaps as 0."""
    cells = [F.coalesce(F.max(F.when(F.col("month") == m, F.col("mwh_mean"))), F.lit(0).cast("bigint"))
             .alias(f"m{m:02d}") for m in MONTHS]
    wide = seasonal.groupBy("plant_id").agg(*cells)
    names = plants.select("plant_id", "plant_name")
    return (wide.join(small_side(names), "plant_id", "left")
            .select("plant_id", "plant_name", *[f"m{m:02d}" for m in MONTHS]))


def _median_by(cells: DataFrame) -> DataFrame:
    """Exact median of ``value`` per ``column``, middle values averaged.

    The rows are numbered in (column, value) order with the distributed
    numbering, so no group is gathered into one task.
    """
    order = [F.col("column").asc(), F.col("value").asc(), F.col("plant_id").asc()]
    numbered = global_row_number(cells.select("column", "value", "plant_id"), order, "_pos")
    spans = numbered.groupBy("column").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    low = F.col("_first") + F.floor((F.col("_n") - 1) / 2)
    high = F.col("_first") + F.floor(F.col("_n") / 2)
    mids = spans.select("column", low.alias("_low"), high.alias("_high"))
    picked = numbered.join(F.broadcast(mids), "column").where(
        (F.col("_pos") == F.col("_low")) | (F.col("_pos") == F.col("_high")))
    return picked.groupBy("column").agg(F.avg("value").alias("median"))


def _score(value, anchors: list) -> F.Column:
    """Piecewise-linear score between anchors: 0 at or below the first, 1 at or above the last."""
    segments = len(anchors) - 1
    base = F.when(value <= anchors[0], F.lit(0.0)).when(value >= anchors[-1], F.lit(1.0))
    for i in range(segments):
        lo, hi = anchors[i], anchors[i + 1]
        inside = (value >= lo) & (value < hi) & (hi > lo)
        base = base.when(inside, (F.lit(float(i)) + (value - lo) / (hi - lo)) / F.lit(float(segments)))
    return base


def heat_scale(annual_matrix_df: DataFrame, factors: DataFrame, seasonal_matrix: DataFrame) -> DataFrame:
    """Scores every dashboard cell from 0 to 1 between its column's anchors.

    annual cells: anchors 0, the column median and its max; factor cells:
    0, 40 and 85; seasonal cells: the column's min and max.  An annual cell
    without a value keeps its row and has no score.
    """
    year_cols = [c for c in annual_matrix_df.columns if c.startswith("gwh_")]
    annual_cells = annual_matrix_df.select(
        "plant_id",
        F.explode(F.array(*[F.struct(F.lit(int(c[4:])).alias("column"),
                                     F.col(c).cast("double").alias("value")) for c in year_cols])
                  .cast("array<struct<column: int, value: double>>")).alias("cell")).select(F.lit("annual").alias("kind"), "plant_id", "cell.column", "cell.value")
    medians = _median_by(annual_cells.where(F.col("value").isNotNull()))
    maxima = annual_cells.groupBy("column").agg(F.max("value").alias("top"))
    anchors_a = medians.join(maxima, "column")
    annual_scored = annual_cells.join(F.broadcast(anchors_a), "column", "left").select(
        "kind", "plant_id", "column", "value",
        _score(F.col("value"), [F.lit(0.0), F.col("median"), F.col("top")]).alias("score"))

    factor_cells = factors.where(F.col("factor").isNotNull()).select(
        F.lit("factor").alias("kind"), "plant_id", F.col("year").cast("int").alias("column"),
        F.col("factor").cast("double").alias("value"))
    factor_scored = factor_cells.select(
        "kind", "plant_id", "column", "value",
        _score(F.col("value"), [F.lit(0.0), F.lit(40.0), F.lit(85.0)]).alias("score"))

    season_cells = seasonal_matrix.select(
        "plant_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("column"), F.col(f"m{m:02d}").cast("double")
                                     .alias("value")) for m in MONTHS])).alias("cell")
    ).select(F.lit("season").alias("kind"), "plant_id", "cell.column", "cell.value")
    bounds = season_cells.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    season_scored = season_cells.join(F.broadcast(bounds), "column").select(
        "kind", "plant_id", "column", "value",
        _score(F.col("value"), [F.col("lo"), F.col("hi")]).alias("score"))

    return annual_scored.unionByName(factor_scored).unionByName(season_scored)


MART = f"WITH monthly AS ({MONTHLY_BY_PLANT_SQL}),\n" + ANNUAL_BY_PLANT_CTE + """,
seasonal AS (SELECT plant_id, month, CAST(round_even(avg(mwh), 0) AS BIGINT) AS mwh_mean,
                    count(mwh) AS years
             FROM monthly GROUP BY plant_id, month)
"""

SEASONALITY_SQL = MART + "SELECT * FROM seasonal"

TYPICAL_YEAR_SQL = MART + """
SELECT plant_id, CAST(round_even(CAST(sum(mwh_mean) AS DECIMAL(20,0)) * 0.001, 1) AS DECIMAL(18,1)) AS gwh
FROM seasonal GROUP BY plant_id
"""

SEASONALITY_MATRIX_SQL = MART + """
SELECT s.plant_id, u.plant_name,
""" + ",\n".join(
    f"  coalesce(max(CASE WHEN s.month = {m} THEN s.mwh_mean END), 0) AS m{m:02d}" for m in MONTHS
) + """
FROM seasonal s LEFT JOIN plant_units u ON s.plant_id = u.plant_id
GROUP BY s.plant_id, u.plant_name
"""

ALIGN_SEASONALITY_SQL = MART + """,
ranking AS (
  SELECT plant_id, plant_name,
         CAST(row_number() OVER (ORDER BY gwh DESC, plant_name NULLS LAST, plant_id) AS INTEGER) AS rank
  FROM (SELECT plant_id, any_value(plant_name) AS plant_name,
               coalesce(max(CASE WHEN year = (SELECT max(year) FROM full_years) THEN gwh END),
                        CAST(0 AS DECIMAL(18,1))) AS gwh
        FROM annual GROUP BY plant_id) t
  WHERE (SELECT max(year) FROM full_years) IS NOT NULL)
SELECT r.rank, s.plant_id, r.plant_name, u.fuel_type, s.month, s.mwh_mean
FROM seasonal s JOIN ranking r ON s.plant_id = r.plant_id
LEFT JOIN plant_units u ON s.plant_id = u.plant_id
"""


def _score_sql(value: str, anchors: list[str]) -> str:
    segments = len(anchors) - 1
    parts = [f"WHEN {value} <= {anchors[0]} THEN 0.0", f"WHEN {value} >= {anchors[-1]} THEN 1.0"]
    for i in range(segments):
        lo, hi = anchors[i], anchors[i + 1]
        parts.append(f"WHEN {value} >= {lo} AND {value} < {hi} AND {hi} > {lo} "
                     f"THEN ({float(i)} + ({value} - {lo}) / ({hi} - {lo})) / {float(segments)}")
    return "CASE " + " ".join(parts) + " END"


def heat_scale_sql(years: list[int]) -> str:
    from wattline.operators.capacity import CAPACITY_FACTOR_CTE

    annual_cells = " UNION ALL ".join(
        f"SELECT plant_id, {y} AS col, CAST(CASE WHEN count(*) FILTER (WHERE year = {y}) > 0 "
        f"THEN max(CASE WHEN year = {y} THEN gwh END) ELSE 0 END AS DOUBLE) AS v "
        f"FROM annual GROUP BY plant_id" for y in years)
    season_cells = " UNION ALL ".join(
        f"SELECT plant_id, {m} AS col, CAST(coalesce(max(CASE WHEN month = {m} THEN mwh_mean END), 0) AS DOUBLE) "
        f"AS v FROM seasonal GROUP BY plant_id" for m in MONTHS)
    return MART + CAPACITY_FACTOR_CTE + f""",
annual_cells AS ({annual_cells}),
annual_anchors AS (SELECT col, median(v) AS mid, max(v) AS top FROM annual_cells GROUP BY col),
season_cells AS ({season_cells}),
season_anchors AS (SELECT col, min(v) AS lo, max(v) AS hi FROM season_cells GROUP BY col)
SELECT 'annual' AS kind, c.plant_id, CAST(c.col AS INTEGER) AS "column", c.v AS value,
       {_score_sql("c.v", ["0.0", "a.mid", "a.top"])} AS score
FROM annual_cells c JOIN annual_anchors a ON c.col = a.col
UNION ALL
SELECT 'factor', plant_id, CAST(year AS INTEGER), CAST(factor AS DOUBLE),
       {_score_sql("CAST(factor AS DOUBLE)", ["0.0", "40.0", "85.0"])}
FROM factors WHERE factor IS NOT NULL
UNION ALL
SELECT 'season', c.plant_id, CAST(c.col AS INTEGER), c.v, {_score_sql("c.v", ["a.lo", "a.hi"])}
FROM season_cells c JOIN season_anchors a ON c.col = a.col
"""


# The stored history spans 2019 to 2025.
HEAT_SCALE_SQL = heat_scale_sql(list(range(2019, 2026)))
