"""Checks of the stored hourly history: stored and pending days, day status,
completeness, repeated rows, missing hours, unknown and post-sale readings,
coverage and the raw sample.

Day-level checks aggregate the readings to one row per day before anything
else, so their later steps handle a calendar-sized table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.joins import is_bounded, small_side
from wattline.functions.values import half_even_percent
from wattline.schemas import EMPTY, OK, PARTIAL

HOURS_PER_DAY = 24
DEFAULT_THRESHOLD = 0.8


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_spine(spark: SparkSession, start, as_of) -> DataFrame:
    """Every day from ``start`` to the day before ``as_of``; empty when as_of <= start."""
    first, stop = _as_date(start), _as_date(as_of)
    days = max((stop - first).days, 0)
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def expected_rows(plants: DataFrame, hours: int = HOURS_PER_DAY) -> F.Column:
    """Rows a complete day holds: ``hours`` times the listed plants (a scalar subquery)."""
    return plants.select((F.count(F.lit(1)) * hours).alias("expected")).scalar()


def threshold_rows(expected: F.Column, threshold: float) -> F.Column:
    """The row count a day needs, as an exact decimal (0.8 x 360 is exactly 288)."""
    return expected.cast("decimal(20,0)") * F.lit(Decimal(str(threshold)))


def stored_days(readings: DataFrame) -> DataFrame:
    """Distinct days already held."""
    return readings.select("reading_date").distinct()


def rows_per_day(readings: DataFrame) -> DataFrame:
    return readings.groupBy("reading_date").agg(F.count(F.lit(1)).alias("rows"))


def _window_counts(readings: DataFrame, start, as_of) -> DataFrame:
    """Stored rows per day from ``start`` to the day before ``as_of``.

    The bounds are literals, so the Parquet scan skips row groups outside them.
    """
    first, stop = _as_date(start), _as_date(as_of)
    window = readings.where((F.col("reading_date") >= F.lit(first)) & (F.col("reading_date") < F.lit(stop)))
    return rows_per_day(window).withColumnRenamed("reading_date", "day")


def pending_days(spark: SparkSession, readings: DataFrame, plants: DataFrame, start, as_of,
                 refetch_partial: bool = False, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Days from ``start`` to the day before ``as_of`` with no stored reading, gaps included.

    With ``refetch_partial`` also the stored days whose row count is strictly
    under ``threshold`` times the expected rows.
    """
    # One row per calendar day on each side.
    joined = day_spine(spark, start, as_of).join(_window_counts(readings, start, as_of), "day", "left")
    missing = F.col("rows").isNull()
    if refetch_partial:
        missing = missing | (F.col("rows") < threshold_rows(expected_rows(plants), threshold))
    return joined.where(missing).select("day")


def day_status(spark: SparkSession, readings: DataFrame, plants: DataFrame, start, as_of,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Grades each day of the window: empty with no rows, partial under the threshold, else ok."""
    counts = _window_counts(readings, start, as_of)
    expected = expected_rows(plants)
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))
    status = (F.when(rows == 0, EMPTY).when(rows < threshold_rows(expected, threshold), PARTIAL)
              .otherwise(OK))
    return day_spine(spark, start, as_of).join(counts, "day", "left").select(
        "day", rows.alias("rows"), expected.cast("bigint").alias("expected"), status.alias("status"))


def completeness(readings: DataFrame, plants: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored days, complete and partial days, and the percent complete.

    Missing days do not lower the percentage: it is over stored days only.
    """
    need = threshold_rows(expected_rows(plants), threshold)
    per_day = rows_per_day(readings)
    summary = per_day.agg(F.count(F.lit(1)).alias("days"),
                          F.count_if(F.col("rows") >= need).alias("complete_days"))
    pct = F.when(F.col("days") > 0,
                 half_even_percent(F.col("complete_days"), F.col("days"), 1)).otherwise(F.lit(0.0))
    return summary.select("days", "complete_days",
                          (F.col("days") - F.col("complete_days")).alias("partial_days"),
                          pct.alias("pct"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Stored rows that occur more than once (nulls match nulls), with their copy count.

    Only rows of a meter's dates on which some hour is repeated can have
    copies.  Those dates are few, so they are found first and other rows are
    left out before rows are compared.
    """
    keys = ["reading_date", "hour", "plant_id", "meter_id", "mwh"]
    suspects = _repeated_hours(readings)
    rows = readings
    if is_bounded(suspects):
        near = F.broadcast(suspects)
        rows = readings.join(near, readings.plant_id.eqNullSafe(near.plant) & F.year("reading_date").eqNullSafe(near.year)
                             & (near.dates.bitwiseAND(_bit(F.dayofyear("reading_date"))) != 0), "left_semi")
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _bit(number: Column) -> Column:
    """One of 64 bits, chosen by ``number``; null chooses the first."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.coalesce(F.pmod(number, F.lit(64)), F.lit(0)).cast("int"))


def _repeated_hours(readings: DataFrame) -> DataFrame:
    """(plant, year, dates): bits of the dates on which a meter may have an hour twice.

    Rows of a date whose hours all have bits of their own are surely distinct.
    """
    days = readings.groupBy("plant_id", "meter_id", "reading_date").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(_bit(F.substring("hour", 1, 2).try_cast("int"))).alias("hours"))
    return days.where(F.col("rows") > F.bit_count("hours")).groupBy(
        F.col("plant_id").alias("plant"), F.year("reading_date").alias("year")).agg(F.bit_or(_bit(F.dayofyear("reading_date"))).alias("dates"))


def plant_day_completeness(readings: DataFrame, hours: int = HOURS_PER_DAY) -> DataFrame:
    """Rows and distinct hours per plant-day; complete when all ``hours`` are present."""
    per_day = readings.groupBy("plant_id", "reading_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("hour").alias("hours"))
    return per_day.withColumn("complete", F.col("hours") == hours)


def _reading_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.sum("mwh").cast("decimal(28,3)").alias("mwh"))


def unknown_plant_readings(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Readings of plant ids missing from the plant list, per id."""
    unknown = readings.join(small_side(plants.select("plant_id")), "plant_id", "left_anti")
    return _reading_summary(unknown)


def post_sale_readings(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Readings the ownership cut-off removes, per sold plant."""
    sold = plants.where(F.col("owned_until").isNotNull()).select("plant_id", "owned_until")
    after = (readings.join(small_side(sold), "plant_id")
             .where(F.col("reading_date") > F.col("owned_until")))
    return _reading_summary(after)


def coverage(readings: DataFrame) -> DataFrame:
    """Row count, first and last day and a label like ``Apr 2019 - Sep 2025``."""
    summary = readings.agg(F.count(F.lit(1)).alias("rows"), F.min("reading_date").alias("first_date"),
                           F.max("reading_date").alias("last_date"))
    label = F.concat(F.date_format("first_date", "MMM yyyy"), F.lit(" - "),
                     F.date_format("last_date", "MMM yyyy"))
    return summary.select("rows", "first_date", "last_date", label.alias("label"))


def raw_sample(readings: DataFrame, plants: DataFrame, n: int = 50_000) -> DataFrame:
    """The first ``n`` stored rows in (day, hour, plant, meter, MWh) order, with plant names.

    Rows are first counted per (day, hour), a calendar-sized table; the
    running count finds the last hour the sample reaches, and only rows up to
    it enter the final top-``n`` sort, so no task ever sorts the whole history.
    """
    slot = F.struct(F.col("reading_date"), F.col("hour").isNull().alias("no_hour"), F.col("hour"))
    counts = readings.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    running = counts.withColumn(
        "upto", F.sum("rows").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)))
    cutoff = running.where(F.col("upto") >= n).select(F.min("slot")).scalar()
    head = readings.where(cutoff.isNull() | (slot <= cutoff))
    order = [F.col("reading_date").asc(), F.col("hour").asc_nulls_last(), F.col("plant_id").asc(),
             F.col("meter_id").asc(), F.col("mwh").asc_nulls_last()]
    first = head.orderBy(*order).limit(n)
    names = plants.select("plant_id", "plant_name")
    return first.join(small_side(names), "plant_id", "left").select(
        F.date_format("reading_date", "yyyy-MM-dd").alias("date"), "hour", "plant_name", "plant_id", "mwh")


def plant_reference(plants: DataFrame) -> DataFrame:
    """The plant list as a report: id, name, fuel, capacity and location."""
    return plants.select("plant_id", "plant_name", "fuel_type", "capacity_mw", "location")


EXPECTED = "(SELECT 24 * count(*) FROM plant_units)"

STORED_DAYS_SQL = "SELECT DISTINCT reading_date FROM meter_readings"

SPINE = """
WITH spine AS (SELECT CAST(d AS DATE) AS day
               FROM range(DATE '2025-09-01', DATE '2026-01-19', INTERVAL 1 DAY) t(d)),
counts AS (SELECT reading_date AS day, count(*) AS rows FROM meter_readings GROUP BY 1)
"""

PENDING_DAYS_SQL = SPINE + """
SELECT s.day FROM spine s LEFT JOIN counts c ON s.day = c.day WHERE c.rows IS NULL
"""

DAY_STATUS_SQL = SPINE + f"""
SELECT s.day, coalesce(c.rows, 0) AS rows, CAST({EXPECTED} AS BIGINT) AS expected,
       CASE WHEN coalesce(c.rows, 0) = 0 THEN 'empty_response'
            WHEN coalesce(c.rows, 0) < 0.8 * {EXPECTED} THEN 'partial_day' ELSE 'ok' END AS status
FROM spine s LEFT JOIN counts c ON s.day = c.day
"""

COMPLETENESS_SQL = f"""
WITH counts AS (SELECT reading_date, count(*) AS rows FROM meter_readings GROUP BY 1),
s AS (SELECT count(*) AS days, count(*) FILTER (WHERE rows >= 0.8 * {EXPECTED}) AS complete_days FROM counts)
SELECT days, complete_days, days - complete_days AS partial_days,
       CASE WHEN days > 0 THEN round_even(CAST(complete_days AS DOUBLE) / CAST(days AS DOUBLE) * 100.0 * 10.0, 0)
            / 10.0 ELSE 0.0 END AS pct
FROM s
"""

DUPLICATE_READINGS_SQL = """
SELECT reading_date, hour, plant_id, meter_id, mwh, count(*) AS copies
FROM meter_readings GROUP BY ALL HAVING count(*) >= 2
"""

PLANT_DAY_COMPLETENESS_SQL = """
SELECT plant_id, reading_date, count(*) AS rows, count(DISTINCT hour) AS hours,
       count(DISTINCT hour) = 24 AS complete
FROM meter_readings GROUP BY plant_id, reading_date
"""

UNKNOWN_PLANT_READINGS_SQL = """
SELECT plant_id, count(*) AS rows, min(reading_date) AS first_date, max(reading_date) AS last_date,
       CAST(sum(mwh) AS DECIMAL(28,3)) AS mwh
FROM meter_readings WHERE plant_id NOT IN (SELECT plant_id FROM plant_units WHERE plant_id IS NOT NULL)
GROUP BY plant_id
"""

POST_SALE_READINGS_SQL = """
SELECT r.plant_id, count(*) AS rows, min(r.reading_date) AS first_date, max(r.reading_date) AS last_date,
       CAST(sum(r.mwh) AS DECIMAL(28,3)) AS mwh
FROM meter_readings r JOIN plant_units u ON r.plant_id = u.plant_id
WHERE u.owned_until IS NOT NULL AND r.reading_date > u.owned_until
GROUP BY r.plant_id
"""

COVERAGE_SQL = """
SELECT count(*) AS rows, min(reading_date) AS first_date, max(reading_date) AS last_date,
       strftime(min(reading_date), '%b %Y') || ' - ' || strftime(max(reading_date), '%b %Y') AS label
FROM meter_readings
"""

PLANT_REFERENCE_SQL = """
SELECT plant_id, plant_name, fuel_type, capacity_mw, location FROM plant_units
"""

RAW_SAMPLE_SQL = """
SELECT strftime(s.reading_date, '%Y-%m-%d') AS date, s.hour, u.plant_name, s.plant_id, s.mwh
FROM (SELECT * FROM meter_readings
      ORDER BY reading_date, hour NULLS LAST, plant_id, meter_id, mwh NULLS LAST LIMIT 50000) s
LEFT JOIN plant_units u ON s.plant_id = u.plant_id
"""


def day_batch_gaps(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Per stored day: request batches with stored rows, batches listed, batches missing.

    A stored day is never fetched again, so a batch whose reply failed on a
    day that other batches filled stays missing; this finds such days.
    Counting per day avoids pairing every batch with every day.
    """
    members = plants.select("plant_id", "fleet_id")
    batches_listed = plants.select(F.count_distinct("fleet_id")).scalar()
    # A left join keeps the days on which no stored row belongs to a listed plant.
    joined = (readings.select("reading_date", "plant_id").join(small_side(members), "plant_id", "left")
              .groupBy("reading_date").agg(F.count_distinct("fleet_id").alias("batches_with_rows")))
    with_rows = F.col("batches_with_rows")
    return joined.select("reading_date", with_rows.alias("batches_with_rows"),
                         batches_listed.alias("batches_listed"),
                         (batches_listed - with_rows).alias("batches_missing"))


def hourly_spikes(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Readings above what the plant's capacity can give in one hour (MWh > MW x 1 h).

    The ratio is null for a plant with a capacity of 0.
    """
    capacity = plants.where(F.col("capacity_mw").isNotNull()).select("plant_id", "capacity_mw")
    rows = readings.join(small_side(capacity), "plant_id")
    ratio = F.try_divide(F.col("mwh").cast("double"), F.col("capacity_mw").cast("double"))
    return (rows.where(F.col("mwh") > F.col("capacity_mw"))
            .select("reading_date", "hour", "plant_id", "meter_id", "mwh", "capacity_mw",
                    ratio.alias("ratio")))


def monthly_gaps(monthly: DataFrame) -> DataFrame:
    """Months inside each plant's first-to-last span of the mart with no row.

    Each plant's span is expanded with ``sequence`` (one row per month of its
    own history) and anti-joined with the mart.
    """
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    spans = monthly.groupBy("plant_id").agg(F.min(first).alias("lo"), F.max(first).alias("hi"))
    months = spans.select("plant_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                          .alias("month_start"))
    present = monthly.select("plant_id", first.alias("month_start"))
    missing = months.join(present, ["plant_id", "month_start"], "left_anti")
    return missing.select("plant_id", F.year("month_start").alias("year"),
                          F.month("month_start").alias("month"),
                          F.date_format("month_start", "yyyy-MM").alias("period"))


DAY_BATCH_GAPS_SQL = """
WITH per AS (SELECT r.reading_date, count(DISTINCT u.fleet_id) AS n
             FROM meter_readings r JOIN plant_units u ON r.plant_id = u.plant_id GROUP BY 1),
days AS (SELECT DISTINCT reading_date FROM meter_readings)
SELECT d.reading_date, coalesce(p.n, 0) AS batches_with_rows,
       (SELECT count(DISTINCT fleet_id) FROM plant_units) AS batches_listed,
       (SELECT count(DISTINCT fleet_id) FROM plant_units) - coalesce(p.n, 0) AS batches_missing
FROM days d LEFT JOIN per p ON d.reading_date = p.reading_date
"""

HOURLY_SPIKES_SQL = """
SELECT r.reading_date, r.hour, r.plant_id, r.meter_id, r.mwh, u.capacity_mw,
       CAST(r.mwh AS DOUBLE) / CAST(u.capacity_mw AS DOUBLE) AS ratio
FROM meter_readings r JOIN plant_units u ON r.plant_id = u.plant_id
WHERE u.capacity_mw IS NOT NULL AND r.mwh > u.capacity_mw
"""


def _monthly_gaps_sql() -> str:
    from wattline.operators.mart import MONTHLY_BY_PLANT_SQL
    return f"WITH monthly AS ({MONTHLY_BY_PLANT_SQL})" + """,
spans AS (SELECT plant_id, min(make_date(year, month, 1)) AS lo, max(make_date(year, month, 1)) AS hi
          FROM monthly GROUP BY plant_id),
months AS (SELECT plant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans)
SELECT plant_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       strftime(m, '%Y-%m') AS period
FROM months
WHERE (plant_id, m) NOT IN (SELECT (plant_id, make_date(year, month, 1)) FROM monthly)
"""


MONTHLY_GAPS_SQL = _monthly_gaps_sql()


def batch_day_status(readings: DataFrame, plants: DataFrame,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Grades each stored batch-day: its plants' rows against 24 per plant of the batch.

    Only batch-days with stored rows appear (``day_batch_gaps`` counts the
    missing ones), so batches are never paired with every day.
    """
    members = plants.select("plant_id", "fleet_id")
    sizes = plants.groupBy("fleet_id").agg((F.count(F.lit(1)) * HOURS_PER_DAY).alias("expected"))
    rows = (readings.select("reading_date", "plant_id").join(small_side(members), "plant_id")
            .groupBy("fleet_id", "reading_date").agg(F.count(F.lit(1)).alias("rows")))
    joined = rows.join(small_side(sizes), "fleet_id")
    status = F.when(F.col("rows") < threshold_rows(F.col("expected"), threshold), PARTIAL).otherwise(OK)
    return joined.select("fleet_id", "reading_date", "rows", "expected", status.alias("status"))


BATCH_DAY_STATUS_SQL = """
WITH sizes AS (SELECT fleet_id, 24 * count(*) AS expected FROM plant_units GROUP BY fleet_id),
rows AS (SELECT u.fleet_id, r.reading_date, count(*) AS rows
         FROM meter_readings r JOIN plant_units u ON r.plant_id = u.plant_id GROUP BY 1, 2)
SELECT r.fleet_id, r.reading_date, r.rows, s.expected,
       CASE WHEN r.rows < 0.8 * s.expected THEN 'partial_day' ELSE 'ok' END AS status
FROM rows r JOIN sizes s ON r.fleet_id = s.fleet_id
"""
