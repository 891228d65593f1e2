"""Hourly history kept as CSV files, each with its own header.

A file's first line names its fields, in any order and in either naming.  The
lines are read as text and held against the header of their own file, so files
of one folder may differ.  A broken line, or any line of a file whose header
lacks a field, is set apart with a reason and never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import MWH_TYPE, local_day, strip_space

_WHOLE_NUMBER = r"^-?[0-9]+(\.0*)?$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,3})?$"

# Each field under the names that files give it.
FIELD_NAMES = {"date": ["date", "reading_date"], "hour": ["hour"], "plant": ["pp_id", "plant_id"],
               "energy": ["production_mwh", "mwh"]}
FOLDER_DAY = "reading_date"


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, header, line) of every line of the CSV files at ``path``.

    In a folder partitioned by ``reading_date`` the day stands in the folder's
    name; it is put before the other fields.
    """
    raw = spark.read.text(path)
    text = F.ltrim(F.col("value"), F.lit("﻿"))
    placed = raw.select(text.alias("line"), *[F.col(c).cast("string") for c in raw.columns if c == FOLDER_DAY],
                        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"))
    heads = (placed.where(F.col("block") == 0).groupBy("file_name").agg(F.min_by("line", "place").alias("header")))
    lines = placed.join(small_side(heads), "file_name")
    if FOLDER_DAY not in raw.columns:
        return lines.select("file_name", "header", "line")
    full = F.concat_ws(",", F.lit(FOLDER_DAY), "header")
    line = F.when(F.col("line") == F.col("header"), full).otherwise(F.concat_ws(",", FOLDER_DAY, "line"))
    return lines.select("file_name", full.alias("header"), line.alias("line"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines as readings, with ``reason`` set for those that are none.

    A header repeated inside a file is left out.
    """
    def fields(text: str) -> F.Column:
        return F.transform(F.split(text, ",", -1), strip_space)

    def position(name: str) -> F.Column:
        found = [F.nullif(F.array_position("names", other), F.lit(0)) for other in FIELD_NAMES[name]]
        return F.coalesce(*found).cast("int")

    split = (lines.select("file_name", "line", fields("header").alias("names"), fields("line").alias("parts"))
             .where(F.col("names") != F.col("parts")))
    known = split.select("file_name", "line", "parts", (F.size("names") == F.size("parts")).alias("complete"),
                         *[position(name).alias(name) for name in FIELD_NAMES],
                         F.nullif(F.array_position("names", "meter_id"), F.lit(0)).cast("int").alias("meter"))
    lacking = F.greatest(*[F.col(name).isNull() for name in FIELD_NAMES])
    named = known.select("file_name", "line", "complete", lacking.alias("lacking"), *[
        F.when(F.col("complete"), F.try_element_at("parts", name)).alias(name) for name in (*FIELD_NAMES, "meter")])
    plant = F.when(F.col("plant").rlike(_WHOLE_NUMBER), F.substring_index("plant", ".", 1).try_cast("bigint"))
    values = named.select(
        "file_name", "line", "complete", "lacking", "energy", local_day(F.col("date")).alias("reading_date"),
        F.nullif("hour", F.lit("")).alias("hour"), plant.alias("plant_id"), F.col("meter").try_cast("bigint").alias("meter_id"),
        F.when(F.col("energy").rlike(_DECIMAL), F.col("energy").try_cast(MWH_TYPE)).alias("mwh"))
    reason = (F.when(F.col("lacking"), "header_lacks_field").when(~F.col("complete"), "field_count")
              .when(F.col("reading_date").isNull(), "bad_date").when(F.col("plant_id").isNull(), "bad_plant")
              .when(F.col("mwh").isNull() & (F.col("energy") != ""), "bad_mwh"))
    return values.select("file_name", "line", "reading_date", "hour", "plant_id", "meter_id", "mwh", reason.alias("reason"))


def read_readings_csv(spark: SparkSession, path: str, rejects: str | None = None) -> DataFrame:
    """The readings of the CSV files at ``path``; broken lines are left out.

    With ``rejects``, the broken lines are written there with file name and reason.
    """
    parsed = parse_lines(csv_lines(spark, path))
    if rejects:
        write_rejects(parsed, rejects)
    return parsed.where(F.col("reason").isNull()).select("reading_date", "hour", "plant_id", "meter_id", "mwh")


def write_rejects(parsed: DataFrame, path: str) -> None:
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line", "reason").write.mode("overwrite").parquet(path)
