"""Normalising the raw rows of feed replies into hourly fact rows.

A reply row carries text only: a local timestamp, the hour, a plant label
``<NAME>-<code>-<plant id>`` and the MWh as text.  Each row is classified once
(plant id, fleet membership, local day, MWh and the reason it is dropped, if
any); the kept rows, the rejects and the per-reply counts are all views of
that one classification, so kept rows plus rejects always equal the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import local_day, mwh_from_text, plant_id_from_label
from wattline.schemas import REQUIRED_FIELDS

FEED_COLUMNS = ["response_id", "date", "hour", "powerPlantName", "total"]

# Reasons a feed row is dropped, in the order they are tested.
NO_LABEL = "no_label"
BAD_LABEL = "bad_label"
OUTSIDE_FLEET = "outside_fleet"
BAD_DATE = "bad_date"


def check_feed_schema(responses: DataFrame) -> DataFrame:
    """One row per reply with a body: its fields, the required ones it lacks, and a flag.

    A reply with an empty field list returned no rows and is not a mismatch.
    """
    replies = responses.where(F.col("fields").isNotNull()).dropDuplicates(["response_id"])
    required = F.array(*[F.lit(name) for name in REQUIRED_FIELDS])
    missing = F.filter(required, lambda name: ~F.array_contains(F.col("fields"), name))
    return replies.select(
        "response_id", "fleet_id", "request_date", "fields", missing.alias("missing"),
        ((F.size("fields") > 0) & (F.size(missing) > 0)).alias("mismatch"))


def extract_plant_id(feed: DataFrame) -> DataFrame:
    """The plant id parsed from each row's label (null when it has none)."""
    return feed.select("response_id", "powerPlantName",
                       plant_id_from_label(F.col("powerPlantName")).alias("plant_id"))


def coerce_mwh(feed: DataFrame) -> DataFrame:
    """Each row's total text as MWh; unparsable or missing values become 0."""
    return feed.select("response_id", "total", mwh_from_text(F.col("total")).alias("mwh"))


def classify_feed(feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Feed rows with plant id, local day, MWh and ``reason`` (null for kept rows).

    Fleet membership is a left join against the plant ids (broadcast when the
    plant list is within its bound), so every feed row survives to be either
    kept or rejected.
    """
    listed = plants.select(F.col("plant_id").alias("listed_id")).distinct()
    parsed = feed.select(*FEED_COLUMNS, plant_id_from_label(F.col("powerPlantName")).alias("plant_id"))
    joined = parsed.join(small_side(listed), parsed["plant_id"] == F.col("listed_id"), "left")
    day = local_day(F.col("date"))
    reason = (F.when(F.col("powerPlantName").isNull(), NO_LABEL)
              .when(F.col("plant_id").isNull(), BAD_LABEL)
              .when(F.col("listed_id").isNull(), OUTSIDE_FLEET)
              .when(day.isNull(), BAD_DATE))
    return joined.select(*FEED_COLUMNS, "plant_id", day.alias("reading_date"),
                         mwh_from_text(F.col("total")).alias("mwh"), reason.alias("reason"))


def fleet_filter(feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Feed rows whose parsed plant id is a listed plant, columns unchanged."""
    listed = plants.select(F.col("plant_id").alias("listed_id"))
    parsed = feed.withColumn("_id", plant_id_from_label(F.col("powerPlantName")))
    kept = parsed.join(small_side(listed), parsed["_id"] == F.col("listed_id"), "left_semi")
    return kept.select(*FEED_COLUMNS)


def normalize_feed(feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Kept feed rows as hourly facts: reply, local day, hour as given, plant id and MWh."""
    return (classify_feed(feed, plants).where(F.col("reason").isNull())
            .select("response_id", "reading_date", "hour", "plant_id", "mwh"))


def feed_rejects(feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Feed rows that normalisation drops, each with the first reason that applies."""
    return (classify_feed(feed, plants).where(F.col("reason").isNotNull())
            .select("response_id", "powerPlantName", "date", "reason"))


def reply_row_counts(feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Per reply: all rows, kept rows and dropped rows by reason."""
    classified = classify_feed(feed, plants)
    return classified.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(F.col("reason").isNull()).alias("kept_rows"),
        F.count_if(F.col("reason") == NO_LABEL).alias("no_label"),
        F.count_if(F.col("reason") == BAD_LABEL).alias("bad_label"),
        F.count_if(F.col("reason") == OUTSIDE_FLEET).alias("outside_fleet"),
        F.count_if(F.col("reason") == BAD_DATE).alias("bad_date"))


PLANT_ID_SQL = """CASE WHEN regexp_matches(trim(powerPlantName, ' \t\n\r\f' || chr(11)), '-[0-9]+$')
  THEN TRY_CAST(regexp_extract(trim(powerPlantName, ' \t\n\r\f' || chr(11)), '-([0-9]+)$', 1) AS BIGINT) END"""

MWH_SQL = """coalesce(CASE WHEN regexp_full_match(trim("total", ' \t\n\r\f' || chr(11)), '-?[0-9]+(\\.[0-9]{0,3})?')
  THEN TRY_CAST(trim("total", ' \t\n\r\f' || chr(11)) AS DECIMAL(18,3)) END, CAST(0 AS DECIMAL(18,3)))"""

DAY_SQL = """CASE WHEN regexp_matches(left("date", 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN TRY_CAST(left("date", 10) AS DATE) END"""

CLASSIFIED_CTE = f"""
parsed AS (SELECT *, {PLANT_ID_SQL} AS plant_id FROM feed_rows),
classified AS (
  SELECT p.*, {DAY_SQL} AS reading_date, {MWH_SQL} AS mwh,
         CASE WHEN p.powerPlantName IS NULL THEN 'no_label'
              WHEN p.plant_id IS NULL THEN 'bad_label'
              WHEN p.plant_id NOT IN (SELECT plant_id FROM plant_units WHERE plant_id IS NOT NULL)
                THEN 'outside_fleet'
              WHEN {DAY_SQL} IS NULL THEN 'bad_date' END AS reason
  FROM parsed p)
"""

CHECK_FEED_SCHEMA_SQL = """
SELECT response_id, fleet_id, request_date, fields,
       list_filter(['date', 'hour', 'powerPlantName', 'total'], lambda x: NOT list_contains(fields, x)) AS missing,
       len(fields) > 0 AND len(list_filter(['date', 'hour', 'powerPlantName', 'total'],
                                           lambda x: NOT list_contains(fields, x))) > 0 AS mismatch
FROM (SELECT DISTINCT ON (response_id) * FROM fetch_responses WHERE fields IS NOT NULL)
"""

EXTRACT_PLANT_ID_SQL = f"SELECT response_id, powerPlantName, {PLANT_ID_SQL} AS plant_id FROM feed_rows"

COERCE_MWH_SQL = f'SELECT response_id, "total", {MWH_SQL} AS mwh FROM feed_rows'

FLEET_FILTER_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT response_id, "date", hour, powerPlantName, "total" FROM classified
WHERE plant_id IN (SELECT plant_id FROM plant_units WHERE plant_id IS NOT NULL)
"""

NORMALIZE_FEED_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT response_id, reading_date, hour, plant_id, mwh FROM classified WHERE reason IS NULL
"""

FEED_REJECTS_SQL = "WITH" + CLASSIFIED_CTE + """
SELECT response_id, powerPlantName, "date", reason FROM classified WHERE reason IS NOT NULL
"""
