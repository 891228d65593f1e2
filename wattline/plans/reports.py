"""Writing the report tables and the dashboard tables, and the whole run.

The monthly mart is written first and read back; every other report is
built from the written mart, so the hourly history is aggregated once per
run and each report's lineage starts at a stored table.  Each report goes to
its own folder, so one can be replaced without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import annual, capacity, mart, metadata, monthly, quality, reconcile, seasonality
from wattline.sources import store as stores

REPORTS = ["monthly", "summary", "by_plant", "wide", "by_fuel", "sample", "validation", "metadata",
           "plant_reference"]
DASHBOARD = ["headline", "annual_matrix", "annual_totals", "capacity_factors", "seasonality", "heat"]


def write_mart(readings: DataFrame, plants: DataFrame, path: str) -> DataFrame:
    """Writes the monthly mart to ``path`` and returns it read back."""
    stores.write_table(mart.monthly_by_plant(readings, plants), path)
    return readings.sparkSession.read.parquet(path).select(*mart.MART_COLUMNS)


def validation(monthly_mart: DataFrame, published: DataFrame) -> DataFrame:
    """Reconciled figures with their variance band."""
    reconciled = reconcile.reconcile(annual.annual_by_fuel(monthly_mart), reconcile.reported_latest(published))
    return reconciled.withColumn("band", reconcile.band_of(F.col("diff_gwh")))


def publish_reports(spark: SparkSession, readings: DataFrame, plants: DataFrame, published: DataFrame,
                    problems: DataFrame, as_of, path: str, sample_rows: int = 50_000,
                    only: list[str] | None = None) -> DataFrame:
    """Writes the nine report tables under ``path`` and returns (report, rows) read from disk.

    ``only`` replaces just the named reports; the monthly mart is then read
    from its folder instead of being rebuilt.
    """
    names = list(only or REPORTS)
    mart_path = f"{path}/monthly"
    if "monthly" in names:
        month_rows = write_mart(readings, plants, mart_path)
    else:
        month_rows = spark.read.parquet(mart_path).select(*mart.MART_COLUMNS)
    builders = {
        "summary": lambda: monthly.monthly_total(month_rows),
        "by_plant": lambda: monthly.by_plant_report(month_rows),
        "wide": lambda: monthly.monthly_wide(month_rows),
        "by_fuel": lambda: monthly.monthly_by_fuel(month_rows),
        "sample": lambda: quality.raw_sample(readings, plants, sample_rows),
        "validation": lambda: validation(month_rows, published),
        "metadata": lambda: metadata.dataset_metadata(readings, plants, problems, as_of),
        "plant_reference": lambda: quality.plant_reference(plants),
    }
    for name in names:
        if name in builders:
            stores.write_table(builders[name](), f"{path}/{name}")
    return stores.row_counts(spark, {name: f"{path}/{name}" for name in REPORTS if name in names})


def dashboard_tables(readings: DataFrame, monthly_mart: DataFrame, plants: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's tables; years come from the data."""
    annual_rows = annual.annual_by_plant(monthly_mart)
    ranking = annual.rank_plants(annual_rows, monthly=monthly_mart)
    matrix = annual.annual_matrix(annual_rows)
    factors = capacity.capacity_factor(monthly_mart, plants)
    averages = capacity.average_capacity_factor(factors)
    seasonal = seasonality.seasonality(monthly_mart)
    return {
        "headline": capacity.headline_metrics(readings, monthly_mart, plants),
        "annual_matrix": matrix.join(ranking.select("plant_id", "rank"), "plant_id", "left"),
        "annual_totals": annual.annual_totals(annual_rows),
        "capacity_factors": factors.join(averages, "plant_id", "left"),
        "seasonality": seasonality.align_seasonality(seasonal, ranking, plants),
        "heat": seasonality.heat_scale(matrix, factors, seasonality.seasonality_matrix(seasonal, plants)),
    }


def dashboard_refresh(spark: SparkSession, readings: DataFrame, plants: DataFrame, path: str) -> DataFrame:
    """Rebuilds the dashboard tables under ``path`` from stored history only."""
    month_rows = write_mart(readings, plants, f"{path}/mart")
    tables = dashboard_tables(readings, month_rows, plants)
    for name in DASHBOARD:
        stores.write_table(tables[name], f"{path}/{name}")
    return stores.row_counts(spark, {name: f"{path}/{name}" for name in DASHBOARD})
