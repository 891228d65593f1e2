"""A whole run: backfill, every report over the updated store, and the closing summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import annual, attempts, mart
from wattline.plans.backfill import backfill, deciding_replies
from wattline.plans.reports import publish_reports
from wattline.sources.store import DayStore


def ingest_and_report(spark: SparkSession, readings: DataFrame, plants: DataFrame, responses: DataFrame, feed: DataFrame,
                      published: DataFrame, start, as_of, run_folder: str, sample_rows: int = 50_000,
                      threshold: float = 0.8, max_attempts: int = 3, days_per_commit: int = 366) -> DataFrame:
    """Keeps the store, the problem log and the reports under ``run_folder``; returns one summary row.

    Started again with the same folder, a stopped run goes on where it ended,
    and a finished one appends nothing.
    """
    store = DayStore(spark, f"{run_folder}/store", base=readings)
    backfill(spark, store, plants, responses, feed, start, as_of, f"{run_folder}/problem-log", threshold, max_attempts,
             days_per_commit=days_per_commit, progress=f"{run_folder}/progress")
    problems = attempts.problem_days(deciding_replies(responses, feed, plants, threshold, max_attempts))
    publish_reports(spark, store.readings(), plants, published, problems, as_of, f"{run_folder}/reports", sample_rows)
    return annual.run_summary(spark.read.parquet(f"{run_folder}/reports/monthly").select(*mart.MART_COLUMNS))
