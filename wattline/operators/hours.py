"""The hourly history of each plant as one series: gaps filled, stops found, double reports told apart.

A plant's meters and repeated rows are added up per hour first (see
:func:`wattline.operators.profiles.plant_hours`), so afterwards no plant has
more rows than its span has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.functions.values import half_even_percent
from wattline.operators.profiles import FULL_HOURS, PLANT_HOURS_CTE, plant_hours

CLOCK_HOUR = r"^([01][0-9]|2[0-3]):00$"
TOTAL_TYPE = "decimal(28,3)"
MEASURED, ESTIMATED, UNKNOWN = "measured", "estimated", "unknown"


def clock_hours(owned: DataFrame) -> DataFrame:
    """A plant's output per date and full hour from 00:00 to 23:00."""
    return plant_hours(owned.where(F.col("hour").rlike(CLOCK_HOUR)))


def _hour_bit() -> F.Column:
    """A number with one bit set, that of the row's full hour."""
    return F.call_function("shiftleft", F.lit(1), F.substring("hour", 1, 2).cast("int"))


def completed_hours(hours: DataFrame, usual: DataFrame) -> DataFrame:
    """Every hour from a plant's first to its last date, marked measured, estimated or unknown.

    A missing hour is estimated by the plant's mean output in that hour of the
    same calendar month, taken from the daily profile ``usual``; without such a
    mean it is unknown and has no value.  ``hours`` comes from
    :func:`clock_hours` and is read several times, so it should be stored.
    Measured hours stay in place: only the missing ones are joined.
    """
    held = hours.groupBy("plant_id", "reading_date").agg(F.bit_or(_hour_bit()).alias("held"))
    spans = held.groupBy("plant_id").agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last"))
    days = spans.select("plant_id", F.explode(F.sequence("first", "last")).alias("reading_date"))
    gaps = (days.join(held, ["plant_id", "reading_date"], "left").withColumn("held", F.coalesce("held", F.lit(0)))
            .where(F.bit_count("held") < len(FULL_HOURS)))
    missing = (gaps.select("plant_id", "reading_date", "held", F.explode(F.array(*map(F.lit, FULL_HOURS))).alias("hour"))
               .where(F.col("held").bitwiseAND(_hour_bit()) == 0).withColumn("month", F.month("reading_date")))
    filled = missing.join(usual.select("plant_id", "month", "hour", "mean_mwh"), ["plant_id", "month", "hour"], "left")

    def series(rows: DataFrame, value: str, kind: F.Column) -> DataFrame:
        return rows.select("plant_id", "reading_date", "hour", F.col(value).cast(TOTAL_TYPE).alias("mwh"), kind.alias("kind"))

    return series(hours, "mwh", F.lit(MEASURED)).unionByName(
        series(filled, "mean_mwh", F.when(F.col("mean_mwh").isNotNull(), ESTIMATED).otherwise(UNKNOWN)))


def completed_months(series: DataFrame) -> DataFrame:
    """Measured and estimated energy per plant and month of a completed series."""
    def energy(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mwh"))), F.lit(0)).cast(TOTAL_TYPE).alias(f"{kind}_mwh")

    return series.groupBy("plant_id", F.year("reading_date").alias("year"), F.month("reading_date").alias("month")).agg(
        energy(MEASURED), F.count_if(F.col("kind") != MEASURED).alias("missing_hours"),
        F.count_if(F.col("kind") == UNKNOWN).alias("unfilled_hours"), energy(ESTIMATED))


def plant_outages(hours: DataFrame, min_hours: int = 24) -> DataFrame:
    """Series of at least ``min_hours`` idle hours without output in between.

    Hours without a row neither end a series nor count as idle.  A series is
    told by the number of the plant's hours with output before it.  A date's
    hours are the bits of two numbers, so plants are followed date by date.
    """
    bit = _hour_bit()
    days = hours.groupBy("plant_id", "reading_date").agg(
        F.coalesce(F.bit_or(F.when(F.col("mwh") > 0, bit)), F.lit(0)).alias("active"),
        F.coalesce(F.bit_or(F.when(F.col("mwh") <= 0, bit)), F.lit(0)).alias("idle"), F.max("hour").alias("last_hour"))
    plant = Window.partitionBy("plant_id")
    before = plant.orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    placed = days.select("plant_id", "reading_date", "active", "idle", F.max(F.struct("reading_date", "last_hour")).over(plant).alias("last"),
                         F.coalesce(F.sum(F.bit_count("active")).over(before), F.lit(0)).alias("before"))
    rows = (placed.where(F.col("idle") != 0).select("*", F.explode(F.array(*map(F.lit, FULL_HOURS))).alias("hour"))
            .where(F.col("idle").bitwiseAND(bit) != 0))
    earlier = F.bit_count(F.col("active").bitwiseAND(bit - 1))
    number = F.datediff("reading_date", F.lit("1970-01-01").cast("date")) * 24 + F.substring("hour", 1, 2).cast("int")
    idle = rows.withColumn("number", number).groupBy("plant_id", (F.col("before") + earlier).alias("series")).agg(
        F.min(F.struct("number", "reading_date", "hour")).alias("from"), F.max(F.struct("number", "reading_date", "hour")).alias("to"),
        F.count(F.lit(1)).alias("idle_hours"), F.first("last").alias("last"))
    between = F.col("to.number") - F.col("from.number") + 1 - F.col("idle_hours")
    ongoing = (F.col("to.reading_date") == F.col("last.reading_date")) & (F.col("to.hour") == F.col("last.last_hour"))
    return idle.where(F.col("idle_hours") >= min_hours).select(
        "plant_id", F.col("from.reading_date").alias("from_date"), F.col("from.hour").alias("from_hour"),
        F.col("to.reading_date").alias("to_date"), F.col("to.hour").alias("to_hour"), "idle_hours",
        between.cast("bigint").alias("unknown_hours"), ongoing.alias("ongoing"))


def double_reported_output(owned: DataFrame, plants: DataFrame) -> DataFrame:
    """Pairs of one site's units with the hours in which both report exactly the same output.

    The units of a site meet hour by hour, and their pairs are counted inside
    each task, so only one row per pair and task is shuffled.
    """
    sites = small_side(plants.where(F.col("complex_id").isNotNull()).select("plant_id", "complex_id"))
    hours = plant_hours(owned.join(small_side(_shared_sites(plants)), "plant_id", "left_semi")).join(sites, "plant_id")
    other = hours.select("complex_id", "reading_date", "hour", F.col("plant_id").alias("other_id"), F.col("mwh").alias("other_mwh"))
    both = hours.join(other, ["complex_id", "reading_date", "hour"]).where(F.col("plant_id") < F.col("other_id"))
    active = (F.col("mwh") > 0) & (F.col("other_mwh") > 0)
    equal = active & (F.col("mwh") == F.col("other_mwh"))
    counts = both.groupBy("plant_id", "other_id").agg(
        F.count(F.lit(1)).alias("shared_hours"), F.count_if(active).alias("active_hours"), F.count_if(equal).alias("equal_hours"),
        F.coalesce(F.sum(F.when(equal, F.col("mwh"))), F.lit(0)).cast(TOTAL_TYPE).alias("equal_mwh"))
    return counts.withColumn("equal_pct", half_even_percent(F.col("equal_hours"), F.col("active_hours"), 1))


def _shared_sites(plants: DataFrame) -> DataFrame:
    """Plants that are not alone at their site."""
    crowded = plants.groupBy("complex_id").count().where(F.col("complex_id").isNotNull() & (F.col("count") > 1))
    return plants.join(small_side(crowded), "complex_id", "left_semi").select("plant_id")


CLOCK_HOURS_CTE = PLANT_HOURS_CTE + r""",
clock AS (SELECT plant_id, reading_date, hour, mwh FROM hourly WHERE regexp_full_match(hour, '([01]\d|2[0-3]):00'))
"""

COMPLETE_HISTORY_SQL = CLOCK_HOURS_CTE + """,
spans AS (SELECT plant_id, min(reading_date) AS lo, max(reading_date) AS hi FROM clock GROUP BY 1),
dated AS (SELECT plant_id, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 HOUR) || generate_series(hi + INTERVAL 1 HOUR, hi + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS t FROM spans),
spine AS (SELECT plant_id, CAST(t AS DATE) AS reading_date, strftime(t, '%H:00') AS hour FROM dated),
usual AS (SELECT plant_id, month(reading_date) AS month, hour,
                 CAST(round_even(CAST(sum(mwh) * 1000 AS DOUBLE) / count(*), 0) / 1000 AS DECIMAL(18,3)) AS mean_mwh FROM clock GROUP BY 1, 2, 3)
SELECT s.plant_id, year(s.reading_date) AS year, month(s.reading_date) AS month, coalesce(sum(c.mwh), 0) AS measured_mwh,
       count(*) FILTER (WHERE c.mwh IS NULL) AS missing_hours, count(*) FILTER (WHERE c.mwh IS NULL AND u.mean_mwh IS NULL) AS unfilled_hours,
       coalesce(sum(u.mean_mwh) FILTER (WHERE c.mwh IS NULL), 0) AS estimated_mwh
FROM spine s LEFT JOIN clock c USING (plant_id, reading_date, hour)
LEFT JOIN usual u ON u.plant_id = s.plant_id AND u.month = month(s.reading_date) AND u.hour = s.hour
GROUP BY 1, 2, 3
"""

PLANT_OUTAGES_SQL = CLOCK_HOURS_CTE + """,
timed AS (SELECT *, reading_date + CAST(left(hour, 2) AS INTEGER) * INTERVAL 1 HOUR AS t FROM clock),
marked AS (SELECT *, (SELECT max(b.t) FROM timed b WHERE b.plant_id = a.plant_id AND b.mwh > 0 AND b.t < a.t) AS ran, max(t) OVER (PARTITION BY plant_id) AS last FROM timed a)
SELECT plant_id, CAST(min(t) AS DATE) AS from_date, strftime(min(t), '%H:00') AS from_hour, CAST(max(t) AS DATE) AS to_date,
       strftime(max(t), '%H:00') AS to_hour, count(*) AS idle_hours, date_diff('hour', min(t), max(t)) + 1 - count(*) AS unknown_hours, max(t) = any_value(last) AS ongoing
FROM marked WHERE mwh <= 0 GROUP BY plant_id, ran HAVING count(*) >= 24
"""

DOUBLE_REPORTED_OUTPUT_SQL = PLANT_HOURS_CTE + """,
sited AS (SELECT h.*, u.complex_id FROM hourly h JOIN plant_units u ON h.plant_id = u.plant_id WHERE u.complex_id IS NOT NULL),
pairs AS (SELECT a.plant_id, b.plant_id AS other_id, a.mwh, a.mwh > 0 AND b.mwh > 0 AS active, a.mwh > 0 AND a.mwh = b.mwh AS same
          FROM sited a JOIN sited b ON a.complex_id = b.complex_id AND a.reading_date = b.reading_date AND a.hour = b.hour AND a.plant_id < b.plant_id)
SELECT plant_id, other_id, count(*) AS shared_hours, count(*) FILTER (WHERE active) AS active_hours, count(*) FILTER (WHERE same) AS equal_hours,
       coalesce(sum(mwh) FILTER (WHERE same), 0) AS equal_mwh,
       CASE WHEN count(*) FILTER (WHERE active) > 0 THEN round_even(count(*) FILTER (WHERE same) * 1000.0 / count(*) FILTER (WHERE active), 0) / 10 END AS equal_pct
FROM pairs GROUP BY 1, 2
"""
