"""Market ids for a plant list that has none, found by name, fuel and province.

Names are compared as sets of words.  Two names that share at least half of
their distinct words also share one of their rarer words, so only plants and
catalogue rows that meet on such a word are compared, and a word that stands in
many names brings few of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.text import fold_text
from wattline.functions.values import strip_space

# Endings for the type of plant, which names carry or lack at will.
TYPE_WORDS = ["hes", "res", "jes", "dgkcs", "bes", "ges"]
LEAST_SCORE = 0.5


def name_words(name: F.Column) -> F.Column:
    """The distinct words of a folded name without the type of plant."""
    words = F.split(name, r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.isin(TYPE_WORDS)))


def _named(rows: DataFrame, key: str, name: str, fuel: str, place: str) -> DataFrame:
    return rows.select(F.col(key).alias("id"), name_words(fold_text(F.col(name))).alias("words"),
                       strip_space(fold_text(F.col(fuel))).alias("fuel"), strip_space(fold_text(F.col(place))).alias("place"))


def _rare_words(named: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, fuel, word) for the rarest words, of which two alike names share one."""
    ranked = (named.select("id", "fuel", F.explode("words").alias("word")).join(small_side(counts), "word")
              .groupBy("id", "fuel").agg(F.array_sort(F.collect_list(F.struct("names", "word")))["word"].alias("words")))
    enough = F.size("words") - F.ceil(F.size("words") * LEAST_SCORE) + 1
    return ranked.select("id", "fuel", F.explode(F.slice("words", F.lit(1), enough.cast("int"))).alias("word"))


def match_plant_ids(plants: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per plant: its market id if exactly one candidate is best, else how many there are.

    ``plants`` counts as a list without ids.  A candidate has the plant's fuel
    and a score (shared words by all distinct words) of at least 0.5.  Of the
    best, those in the plant's province come before the others.
    """
    mine = _named(plants, "plant_id", "plant_name", "fuel_type", "location")
    market = _named(catalog, "catalog_id", "name", "fuel", "province")
    counts = mine.select("words").unionByName(market.select("words")).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    left = _rare_words(mine, counts).withColumnRenamed("id", "plant_id")
    right = _rare_words(market, counts).withColumnRenamed("id", "catalog_id")
    same_fuel = left["fuel"].eqNullSafe(right["fuel"]) & (left["word"] == right["word"])
    met = left.join(right, same_fuel).select("plant_id", "catalog_id").distinct()
    compared = (met.join(mine.select(F.col("id").alias("plant_id"), F.col("words").alias("a"), F.col("place").alias("here")), "plant_id")
                .join(market.select(F.col("id").alias("catalog_id"), F.col("words").alias("b"), F.col("place").alias("there")), "catalog_id"))
    score = F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))
    scored = compared.select("plant_id", "catalog_id", score.alias("score"), F.col("here").eqNullSafe(F.col("there")).alias("near")).where(F.col("score") >= LEAST_SCORE)
    best = F.struct("score", "near")
    found = scored.groupBy("plant_id", "score", "near").agg(F.count(F.lit(1)).alias("best"), F.min("catalog_id").alias("catalog_id"))
    top = found.groupBy("plant_id").agg(F.max_by(F.struct("score", "best", "catalog_id"), best).alias("top"))
    one = F.col("top.best") == 1
    return plants.select("plant_id").join(top, "plant_id", "left").select(
        "plant_id", F.when(one, "matched").when(F.col("top").isNotNull(), "ambiguous").otherwise("none").alias("status"),
        F.when(one, F.col("top.catalog_id")).alias("catalog_id"), F.col("top.score").alias("score"),
        F.coalesce("top.best", F.lit(0).cast("bigint")).alias("best"))


def _words_sql(name: str) -> str:
    folded = f"lower(replace(strip_accents({name}), 'ı', 'i'))"
    return (f"list_distinct(list_filter(regexp_split_to_array({folded}, '[^\\p{{L}}\\p{{N}}]+'), "
            f"lambda w: w NOT IN ('', 'hes', 'res', 'jes', 'dgkcs', 'bes', 'ges')))")


def _plain_sql(name: str) -> str:
    return f"trim(lower(replace(strip_accents({name}), 'ı', 'i')))"


MATCH_PLANT_IDS_SQL = f"""
WITH a AS (SELECT plant_id, {_words_sql('plant_name')} AS w, {_plain_sql('fuel_type')} AS fuel, {_plain_sql('location')} AS place FROM plant_units),
b AS (SELECT catalog_id, {_words_sql('name')} AS w, {_plain_sql('fuel')} AS fuel, {_plain_sql('province')} AS place FROM plant_catalog),
scored AS (SELECT a.plant_id, b.catalog_id, a.place IS NOT DISTINCT FROM b.place AS near,
                  len(list_intersect(a.w, b.w)) * 1.0 / nullif(len(list_distinct(a.w || b.w)), 0) AS score
           FROM a JOIN b ON a.fuel IS NOT DISTINCT FROM b.fuel),
best AS (SELECT * FROM scored WHERE score >= 0.5 QUALIFY rank() OVER (PARTITION BY plant_id ORDER BY score DESC, near DESC) = 1)
SELECT a.plant_id, CASE count(b.catalog_id) WHEN 0 THEN 'none' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN count(b.catalog_id) = 1 THEN min(b.catalog_id) END AS catalog_id, max(b.score) AS score, count(b.catalog_id) AS best
FROM a LEFT JOIN best b USING (plant_id) GROUP BY a.plant_id
"""
