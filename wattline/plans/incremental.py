"""Keeping the stored monthly mart current after a backfill.

The mart is stored partitioned by period.  New rows touch a few months; only
those months are recomputed, from all of their readings old and new, and
written with dynamic partition overwrite, so every other month's files stay
exactly as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import mart

MART_SCHEMA = ("year int, month int, plant_id bigint, mwh decimal(18,1), plant_name string, "
               "fuel_type string, capacity_mw decimal(10,2), location string, period string")


def write_monthly_store(monthly_rows: DataFrame, path: str) -> None:
    """Writes mart rows as period partitions, replacing only the periods they carry."""
    (monthly_rows.hint("rebalance", "period").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path))


def read_monthly_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*mart.MART_COLUMNS)


def refresh_months(readings: DataFrame, new_rows: DataFrame, plants: DataFrame, path: str) -> None:
    """Recomputes the months that ``new_rows`` touch and rewrites just those periods.

    ``readings`` is the history before the new rows.  The touched months are a
    calendar-bounded list; the history is cut to them with literal day ranges,
    so a day-partitioned store reads only those months' partitions and a
    Parquet scan skips row groups outside them.
    """
    months = sorted(r.month for r in new_rows.select(F.trunc("reading_date", "month").alias("month"))
                    .distinct().collect())
    if not months:
        return
    in_months = None
    for first in months:
        nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
        one = (F.col("reading_date") >= F.lit(first)) & (F.col("reading_date") < F.lit(nxt))
        in_months = one if in_months is None else in_months | one
    cols = ["reading_date", "plant_id", "mwh"]
    old = readings.select(*cols).where(in_months)
    fresh = new_rows.select(*cols)
    write_monthly_store(mart.monthly_by_plant(old.unionByName(fresh), plants), path)
