"""How a plant's output is spread over hours, days and years.

Hourly figures first add up a plant's meters and repeated rows per hour.  That
sum has a partial step, so a plant with a large share of all readings is
folded inside each task; afterwards a plant has at most one row per hour of
the calendar.  A plant's full hours of one date travel as one row, which takes
a fraction of the memory and traffic of a row per hour.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.values import MWH_TYPE, half_even_percent, half_even_quotient
from wattline.operators.mart import MONTHLY_BY_PLANT_SQL, OWNED_READINGS_SQL

DURATION_POINTS = [10, 50, 90]
FULL_HOURS = [f"{hour:02d}:00" for hour in range(24)]
THOUSANDTH = Decimal("0.001")
# Thousandths are split here into a low part and a high one, which is mostly absent.
PART = 10 ** 12
HIGHEST = 4 * 10 ** 6


def _plant_dates(owned: DataFrame) -> tuple[DataFrame, list[tuple[F.Column, F.Column, F.Column]]]:
    """A plant's output per date, and each hour's label, low and high part in those rows.

    Values are added as whole thousandths in two parts, so that no sum of a
    stored value's full range runs over.
    """
    thousandths = (F.col("mwh") * 1000).cast("bigint")
    full = F.col("hour").isin(FULL_HOURS)
    rows = owned.where(F.col("hour").isNotNull() & F.col("mwh").isNotNull()).select(
        "plant_id", "reading_date", F.when(full, F.substring("hour", 1, 2).cast("int")).alias("slot"), F.when(~full, F.col("hour")).alias("other"),
        (thousandths % PART).alias("low"), F.nullif((thousandths - thousandths % PART) / PART, F.lit(0)).cast("bigint").alias("high"))

    def sums(name: str, chosen: F.Column) -> list[F.Column]:
        return [F.sum(F.when(chosen, F.col(part))).alias(f"{part}_{name}") for part in ("low", "high")]

    days = rows.groupBy("plant_id", "reading_date", "other").agg(
        *[column for slot, hour in enumerate(FULL_HOURS) for column in sums(hour[:2], F.col("slot") == slot)],
        *sums("other", F.col("other").isNotNull()))
    labels = {**{hour[:2]: F.lit(hour) for hour in FULL_HOURS}, "other": F.col("other")}
    return days, [(label, F.col(f"low_{name}"), F.col(f"high_{name}")) for name, label in labels.items()]


def plant_hours(owned: DataFrame) -> DataFrame:
    """A plant's output per date and hour over all its meters; rows without hour or value are left out."""
    days, parts = _plant_dates(owned)
    cells = [F.struct(hour.alias("hour"), low.alias("low"), high.alias("high")) for hour, low, high in parts]
    hours = days.select("plant_id", "reading_date", F.inline(F.array(*cells))).where(F.col("low").isNotNull())
    low, high = F.col("low").cast("decimal(19,0)"), F.coalesce("high", F.lit(0)).cast("decimal(19,0)")
    total = F.when(F.col("high").isNull(), low * F.lit(THOUSANDTH)).otherwise((high * F.lit(Decimal(PART)) + low) * F.lit(THOUSANDTH))
    return hours.select("plant_id", "reading_date", "hour", total.cast("decimal(28,3)").alias("mwh"))


def output_duration(owned: DataFrame, points: list[int] | None = None) -> DataFrame:
    """The output a plant reaches or exceeds in at least 10, 50 and 90 percent of its hours.

    A date's outputs travel as one array of whole thousandths.  A plant's
    arrays, bounded by the hours of the calendar, are sorted in one piece.
    """
    days, parts = _plant_dates(owned)
    # Sums beyond the range of a stored value are cut to a number that is still beyond it, so their place stays.
    outputs = [low + F.greatest(F.least(F.coalesce(high, F.lit(0)), F.lit(HIGHEST)), F.lit(-HIGHEST)) * PART for _, low, high in parts]
    dates = days.select("plant_id", F.array_compact(F.array(*outputs)).alias("outputs"))
    plants = dates.groupBy("plant_id").agg(F.sort_array(F.flatten(F.collect_list("outputs"))).alias("outputs"))
    hours = F.size("outputs")
    cells = [(F.element_at("outputs", (hours - F.ceil(hours * p / F.lit(100)) + 1).cast("int")).cast("decimal(19,0)") * F.lit(THOUSANDTH))
             .cast(MWH_TYPE).alias(f"p{p}") for p in points or DURATION_POINTS]
    return plants.select("plant_id", hours.cast("bigint").alias("hours"), *cells)


def daily_profile(owned: DataFrame) -> DataFrame:
    """Mean output per plant, calendar month and hour of the day, over the dates that have it.

    The dates of a month are the bits of one number, so a month's readings of
    an hour fold into one row before they are shuffled.
    """
    date_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("reading_date") - 1)
    months = owned.where(F.col("hour").isNotNull() & F.col("mwh").isNotNull()).groupBy(
        "plant_id", F.year("reading_date").alias("year"), F.month("reading_date").alias("month"), "hour").agg(
        F.sum("mwh").alias("total"), F.bit_or(date_bit).alias("dates"))
    by_hour = months.groupBy("plant_id", "month", "hour").agg(
        F.sum("total").alias("total"), F.sum(F.bit_count("dates")).alias("days"))
    thousandths = half_even_quotient((F.col("total") * 1000).cast("decimal(38,0)"), F.col("days").cast("decimal(20,0)"))
    return by_hour.select("plant_id", "month", "hour", (thousandths * F.lit(THOUSANDTH)).cast(MWH_TYPE).alias("mean_mwh"), "days")


def output_trend(monthly: DataFrame) -> DataFrame:
    """Each plant-month beside the same month a year before, with the trailing twelve months.

    Months are numbered through the years and windows range over those
    numbers, so a missing month is a gap and is never filled by an older one.
    """
    numbered = monthly.select("plant_id", "year", "month", "mwh", (F.col("year") * 12 + F.col("month")).alias("number"))
    plant = Window.partitionBy("plant_id").orderBy("number")
    year_before, twelve = plant.rangeBetween(-12, -12), plant.rangeBetween(-11, 0)
    with_sums = numbered.select("*", F.max("mwh").over(year_before).alias("previous_mwh"),
                                F.when(F.count("mwh").over(twelve) == 12, F.sum("mwh").over(twelve)).cast("decimal(28,1)").alias("trailing_mwh"))
    change = F.when(F.col("previous_mwh") > 0, half_even_percent(F.col("mwh") - F.col("previous_mwh"), F.col("previous_mwh"), 1))
    return with_sums.select("plant_id", "year", "month", "mwh", "previous_mwh", change.alias("change_pct"), "trailing_mwh")


PLANT_HOURS_CTE = f"""
WITH owned AS ({OWNED_READINGS_SQL}),
hourly AS (SELECT plant_id, reading_date, hour, sum(mwh) AS mwh FROM owned
           WHERE hour IS NOT NULL AND mwh IS NOT NULL GROUP BY ALL)
"""

OUTPUT_DURATION_SQL = PLANT_HOURS_CTE + """,
sorted AS (SELECT plant_id, list(mwh ORDER BY mwh DESC) AS v FROM hourly GROUP BY plant_id)
SELECT plant_id, len(v) AS hours, v[(len(v) * 10 + 99) // 100] AS p10,
       v[(len(v) * 50 + 99) // 100] AS p50, v[(len(v) * 90 + 99) // 100] AS p90
FROM sorted
"""

DAILY_PROFILE_SQL = PLANT_HOURS_CTE + """
SELECT plant_id, month(reading_date) AS month, hour,
       round_even(CAST(sum(mwh) * 1000 AS DOUBLE) / count(*), 0) / 1000 AS mean_mwh, count(*) AS days
FROM hourly GROUP BY 1, 2, 3
"""

OUTPUT_TREND_SQL = f"""
WITH m AS (SELECT plant_id, year, month, mwh, year * 12 + month AS n FROM ({MONTHLY_BY_PLANT_SQL}))
SELECT a.plant_id, a.year, a.month, a.mwh, b.mwh AS previous_mwh,
       CASE WHEN b.mwh > 0 THEN round_even(CAST((a.mwh - b.mwh) * 1000 AS DOUBLE) / CAST(b.mwh AS DOUBLE), 0) / 10 END AS change_pct,
       (SELECT CASE WHEN count(c.mwh) = 12 THEN sum(c.mwh) END FROM m c
        WHERE c.plant_id = a.plant_id AND c.n BETWEEN a.n - 11 AND a.n) AS trailing_mwh
FROM m a LEFT JOIN m b ON a.plant_id = b.plant_id AND b.n = a.n - 12
"""
