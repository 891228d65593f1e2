"""Keyword search of the market plant catalogue.

Names and owners are folded (decomposed, marks dropped, dotless i mapped to
i, lower-cased) before a substring test, so case and Turkish dots do not
matter.  The keyword list is a short parameter carried as a literal array on
each catalogue row and exploded there, so no join is needed to test it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.text import fold, fold_text
from wattline.functions.values import strip_space

CONFIRMED = "confirmed"
FALSE_MATCH = "false_match"


def plant_candidates(spark: SparkSession, catalog: DataFrame, plants: DataFrame,
                     keywords: list[str]) -> DataFrame:
    """One row per (catalogue plant, keyword) match, confirmed when it is a listed plant."""
    words = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(fold(k)).alias("folded")) for k in keywords])
    folded = catalog.select("catalog_id", "name", "organization",
                            fold_text(F.col("name")).alias("_name"),
                            fold_text(F.col("organization")).alias("_org"),
                            F.explode(words).alias("_word"))
    hit = F.col("_name").contains(F.col("_word.folded")) | F.col("_org").contains(F.col("_word.folded"))
    matches = folded.where(hit).select("catalog_id", "name", "organization", F.col("_word.keyword").alias("keyword"))
    listed = plants.select(F.col("plant_id").alias("catalog_id"), F.lit(True).alias("_listed"))
    joined = matches.join(small_side(listed), "catalog_id", "left")
    status = F.when(F.col("_listed"), CONFIRMED).otherwise(FALSE_MATCH)
    return joined.select("catalog_id", "keyword", "name", "organization", status.alias("status"))


def plant_list_check(plants: DataFrame, catalog: DataFrame) -> DataFrame:
    """The plant list against the catalogue: unknown ids, differing fuel or province, capacities to fill in."""
    def folded(name: str) -> F.Column:
        return strip_space(fold_text(F.col(name)))

    listed = plants.select("plant_id", "capacity_mw", folded("fuel_type").alias("_fuel_here"), folded("location").alias("_place_here"))
    market = catalog.select(F.col("catalog_id").alias("plant_id"), F.lit(True).alias("_known"), F.col("installed_mw").alias("catalog_mw"),
                            folded("fuel").alias("_fuel"), folded("province").alias("_place"))
    return listed.join(market, "plant_id", "left").select(
        "plant_id", F.coalesce("_known", F.lit(False)).alias("in_catalog"),
        F.when(F.col("_known"), ~F.col("_fuel_here").eqNullSafe(F.col("_fuel"))).alias("fuel_differs"),
        F.when(F.col("_known"), ~F.col("_place_here").eqNullSafe(F.col("_place"))).alias("location_differs"),
        "capacity_mw", "catalog_mw", (F.col("capacity_mw").isNull() & F.col("catalog_mw").isNotNull()).alias("filled"))


def _fold_sql(col: str) -> str:
    return f"lower(replace(strip_accents({col}), 'ı', 'i'))"


PLANT_CANDIDATES_SQL = f"""
SELECT c.catalog_id, k.keyword, c.name, c.organization,
       CASE WHEN u.plant_id IS NOT NULL THEN 'confirmed' ELSE 'false_match' END AS status
FROM plant_catalog c
JOIN (SELECT 'Meltem' AS keyword) k
  ON contains({_fold_sql('c.name')}, {_fold_sql('k.keyword')})
  OR contains({_fold_sql('c.organization')}, {_fold_sql('k.keyword')})
LEFT JOIN plant_units u ON c.catalog_id = u.plant_id
"""

PLANT_LIST_CHECK_SQL = f"""
SELECT u.plant_id, c.catalog_id IS NOT NULL AS in_catalog,
       CASE WHEN c.catalog_id IS NOT NULL THEN trim({_fold_sql('u.fuel_type')}) IS DISTINCT FROM trim({_fold_sql('c.fuel')}) END AS fuel_differs,
       CASE WHEN c.catalog_id IS NOT NULL THEN trim({_fold_sql('u.location')}) IS DISTINCT FROM trim({_fold_sql('c.province')}) END AS location_differs,
       u.capacity_mw, c.installed_mw AS catalog_mw, u.capacity_mw IS NULL AND c.installed_mw IS NOT NULL AS filled
FROM plant_units u LEFT JOIN plant_catalog c ON u.plant_id = c.catalog_id
"""
