"""Declared schemas of every input table and of the tables the jobs write.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly at the scan instead of silently changing a column type.
"""

from pyspark.sql import types as T

PLANT_UNITS = T.StructType([
    T.StructField("plant_id", T.LongType()),
    T.StructField("plant_name", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("capacity_mw", T.DecimalType(10, 2)),
    T.StructField("location", T.StringType()),
    T.StructField("complex_id", T.LongType()),
    T.StructField("owned_until", T.DateType()),
    T.StructField("fleet_id", T.LongType()),
])

METER_READINGS = T.StructType([
    T.StructField("reading_date", T.DateType()),
    T.StructField("hour", T.StringType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("mwh", T.DecimalType(18, 3)),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

FEED_ROWS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("powerPlantName", T.StringType()),
    T.StructField("total", T.StringType()),
])

PLANT_CATALOG = T.StructType([
    T.StructField("catalog_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("organization", T.StringType()),
    T.StructField("eic", T.StringType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("installed_mw", T.DoubleType()),
])

PUBLISHED_OUTPUT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("reported_gwh", T.DecimalType(18, 1)),
    T.StructField("edition", T.IntegerType()),
])

GAP_BOUNDS = T.StructType([
    T.StructField("fuel_type", T.StringType()),
    T.StructField("low_gwh", T.DecimalType(18, 1)),
    T.StructField("high_gwh", T.DecimalType(18, 1)),
    T.StructField("reason", T.StringType()),
])

REPLY_COUNTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("sent_rows", T.LongType()),
])

PLANT_STARTS = T.StructType([
    T.StructField("plant_id", T.LongType()),
    T.StructField("started_on", T.DateType()),
])

MARKET_READINGS = T.StructType([
    T.StructField("reading_date", T.DateType()),
    T.StructField("hour", T.StringType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("eic", T.StringType()),
    T.StructField("mwh", T.DecimalType(18, 3)),
])

HISTORY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "plant_units": PLANT_UNITS,
    "meter_readings": METER_READINGS,
    "fetch_responses": FETCH_RESPONSES,
    "feed_rows": FEED_ROWS,
    "plant_catalog": PLANT_CATALOG,
    "published_output": PUBLISHED_OUTPUT,
    "gap_bounds": GAP_BOUNDS,
    "reply_counts": REPLY_COUNTS,
    "plant_starts": PLANT_STARTS,
    "history_lines": HISTORY_LINES,
    "market_readings": MARKET_READINGS,
}

# Hourly fact rows as the backfill appends them (no meter id is known).
FACT_ROWS = T.StructType([
    T.StructField("reading_date", T.DateType()),
    T.StructField("hour", T.StringType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("mwh", T.DecimalType(18, 3)),
])

# The log of batch-days whose final fetch status is not ok.
PROBLEM_LOG = T.StructType([
    T.StructField("fleet_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])

# Fetch outcomes, in the order the feed's status vocabulary lists them.
OK = "ok"
PARTIAL = "partial_day"
EMPTY = "empty_response"
SCHEMA = "schema_mismatch"
ERROR = "api_error"

# Field names every reply row must carry.
REQUIRED_FIELDS = ["date", "hour", "powerPlantName", "total"]
