"""The resumable backfill, and merging fetched batch-days into the store.

``backfill`` fetches only days the store lacks: it grades the landed replies
of the pending days, keeps the rows of each batch-day's deciding reply when
it is ok or partial, writes them as whole days and logs every non-OK
batch-day.  Days are committed in groups, so a stopped run keeps the days it
finished, and goes on from there when its progress folder is passed again.  A day with any stored row is never
fetched again.

``upsert_batch_days`` instead replaces, for every ok or partial batch-day, the
stored rows of that batch's plants on that day; applying it twice changes
nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.operators import attempts, feed as feed_ops, quality
from wattline.schemas import EMPTY, ERROR, OK, PARTIAL
from wattline.session import scratch_path
from wattline.sources import store as stores
from wattline.sources.store import DayStore

log = logging.getLogger(__name__)

FACT_COLUMNS = ["reading_date", "hour", "plant_id", "mwh"]


def deciding_replies(responses: DataFrame, feed: DataFrame, plants: DataFrame,
                     threshold: float, max_attempts: int) -> DataFrame:
    """Resolved batch-days (with the deciding reply's counts, error and fields)."""
    graded = attempts.grade_replies(responses, feed, plants, threshold)
    return attempts.resolve_attempts(graded, max_attempts)


def kept_rows(resolved: DataFrame, feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Normalised rows of every ok or partial deciding reply, repeats kept."""
    chosen = resolved.where(F.col("status").isin(OK, PARTIAL)).select("response_id")
    rows = feed_ops.normalize_feed(feed, plants)
    return rows.join(chosen, "response_id", "left_semi")


@dataclass
class BackfillRun:
    """What one backfill run did."""

    days: list            # pending days this run handled, in order
    appended: DataFrame   # rows the run wrote to the store
    problems: DataFrame   # non-OK batch-days of the handled days
    rerun_advised: bool   # more error and empty batch-days than the retry limit


def backfill(spark: SparkSession, store: DayStore, plants: DataFrame, responses: DataFrame,
             feed: DataFrame, start, as_of, log_path: str, threshold: float = 0.8,
             max_attempts: int = 3, retry_limit: int = 5, days_per_commit: int = 366,
             refetch_partial: bool = False, progress: str | None = None) -> BackfillRun:
    """Fetches the store's pending days from landed replies and commits them in groups.

    The pending days form a calendar-bounded list (at most one entry per day
    of the window), which drives the commits.  ``progress`` names a folder
    that remembers the run until it ends: started again with it, a stopped run
    keeps its list of days and repeats at most one write, whose content is
    already staged.
    """
    finished = f"{progress}/finished"
    run = f"{progress}/run-{_marks(spark, finished):05d}" if progress else scratch_path(spark, "backfill")
    if not _marks(spark, f"{run}/planned"):
        pending = quality.pending_days(spark, store.readings(), plants, start, as_of, refetch_partial, threshold)
        place = F.row_number().over(Window.orderBy("day")) - 1
        stores.write_table(pending.select("day", F.floor(place / days_per_commit).alias("part")), f"{run}/days")
        _mark(spark, f"{run}/planned")
    groups: dict[int, list] = {}
    for row in spark.read.parquet(f"{run}/days").orderBy("day").collect():
        groups.setdefault(row.part, []).append(row.day)
    written, fresh_paths = [], []
    for part, group in groups.items():
        folder = f"{run}/group-{part:05d}"
        day_frame = spark.createDataFrame([(d,) for d in group], "day date")
        if not _marks(spark, f"{folder}/staged"):
            chosen = responses.join(F.broadcast(day_frame), F.col("request_date") == F.col("day"), "left_semi")
            # Only the rows of this group's replies are parsed.
            rows_in_group = feed.join(chosen.select("response_id").distinct(), "response_id", "left_semi")
            # The verdicts feed both the rows and the log: write them once and read them back.
            stores.write_table(deciding_replies(chosen, rows_in_group, plants, threshold, max_attempts), f"{folder}/verdicts")
            resolved = spark.read.parquet(f"{folder}/verdicts")
            stores.write_table(kept_rows(resolved, rows_in_group, plants).select(*FACT_COLUMNS), f"{folder}/rows")
            replaced = fetched_plant_days(resolved, plants) if refetch_partial else None
            stage_days(store, spark.read.parquet(f"{folder}/rows"), replaced, f"{folder}/content")
            _mark(spark, f"{folder}/staged")
        if not _marks(spark, f"{folder}/committed"):
            stores.replace_log_days(attempts.problem_days(spark.read.parquet(f"{folder}/verdicts")), day_frame, log_path)
            commit_days(store, f"{folder}/content")
            _mark(spark, f"{folder}/committed")
        fresh_paths.append(f"{folder}/rows")
        written.extend(group)
        log.info("backfill committed %d days up to %s", len(group), group[-1])
    if progress:
        _mark(spark, finished)
    all_days = spark.createDataFrame([(d,) for d in written], "day date")
    appended = spark.read.parquet(*fresh_paths) if fresh_paths else store.written_rows().select(*FACT_COLUMNS).limit(0)
    problems = stores.read_day_log(spark, log_path).join(F.broadcast(all_days), "day", "left_semi")
    retry = problems.where(F.col("status").isin(ERROR, EMPTY)).count()
    advised = retry > retry_limit
    if advised:
        log.warning("%d error or empty batch-days: run the backfill again to retry them", retry)
    return BackfillRun(written, appended, problems, advised)


def fetched_plant_days(resolved: DataFrame, plants: DataFrame) -> DataFrame:
    """Plant-days that an ok or partial reply brings anew."""
    chosen = resolved.where(F.col("status").isin(OK, PARTIAL)).select("fleet_id", "request_date")
    return (chosen.join(small_side(plants.select("fleet_id", "plant_id")), "fleet_id")
            .select(F.col("request_date").alias("reading_date"), "plant_id").distinct())


def _mark(spark: SparkSession, path: str) -> None:
    """Notes that a step is done, by one more row at ``path``."""
    spark.range(1).coalesce(1).write.mode("append").parquet(path)


def _marks(spark: SparkSession, path: str) -> int:
    return stores.read_or_empty(spark, path, spark.range(0).schema).count()


def merge_days(store: DayStore, fresh: DataFrame, replaced: DataFrame | None, staged: str) -> None:
    """Adds rows to their days, after removing the stored rows of ``replaced`` plant-days."""
    stage_days(store, fresh, replaced, staged)
    commit_days(store, staged)


def stage_days(store: DayStore, fresh: DataFrame, replaced: DataFrame | None, staged: str) -> None:
    """Writes the new content of all affected days, and the list of those days, under ``staged``.

    Replies can hold rows of other days than the requested one, so a day's
    stored rows are always carried over.  Staging cuts the lineage to the days
    that are about to be overwritten, and lets a stopped commit be repeated.
    """
    days = fresh.select("reading_date")
    if replaced is not None:
        days = days.unionByName(replaced.select("reading_date"))
    stores.write_table(days.distinct(), f"{staged}/days")
    days = store.spark.read.parquet(f"{staged}/days")
    kept = store.readings().join(F.broadcast(days), "reading_date", "left_semi")
    if replaced is not None:
        kept = kept.join(replaced, ["reading_date", "plant_id"], "left_anti")
    stores.write_table(append_readings(kept, fresh), f"{staged}/readings")


def commit_days(store: DayStore, staged: str) -> None:
    """Puts staged days in place of the stored ones; doing it twice changes nothing."""
    store.replace_days(store.spark.read.parquet(f"{staged}/readings"), store.spark.read.parquet(f"{staged}/days"))


def upsert_batch_days(store: DayStore, plants: DataFrame, resolved: DataFrame, feed: DataFrame,
                      scratch: str) -> None:
    """Replaces, per ok or partial batch-day, the stored rows of that batch's plants.

    The verdicts (one row per batch-day) and then the new content of every
    affected day are first written under ``scratch`` (a folder in the shared
    checkpoint root): the verdicts feed three branches of the merge, and the
    staged days cut the lineage to the store before its own days are
    overwritten.
    """
    spark = store.spark
    resolved.write.mode("overwrite").parquet(f"{scratch}/verdicts")
    resolved = spark.read.parquet(f"{scratch}/verdicts")
    merge_days(store, kept_rows(resolved, feed, plants), fetched_plant_days(resolved, plants), f"{scratch}/days")


def append_readings(readings: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union of stored readings and newly kept rows (``meter_id`` null), no de-duplication."""
    fresh = new_rows.select(*FACT_COLUMNS).withColumn("meter_id", F.lit(None).cast("bigint"))
    return readings.select(*stores.READING_COLUMNS).unionByName(fresh.select(*stores.READING_COLUMNS))


def _with_resolved(select: str) -> str:
    from wattline.operators.attempts import GRADED_CTE
    from wattline.operators.feed import CLASSIFIED_CTE
    return "WITH" + CLASSIFIED_CTE + "," + GRADED_CTE + """,
spine AS (SELECT CAST(d AS DATE) AS day
          FROM range(DATE '2025-09-01', DATE '2026-01-19', INTERVAL 1 DAY) t(d)),
pending AS (SELECT day FROM spine WHERE day NOT IN (SELECT DISTINCT reading_date FROM meter_readings)),
new_rows AS (SELECT c.reading_date, c.hour, c.plant_id, c.mwh, r.fleet_id, r.request_date
             FROM classified c JOIN resolved r ON c.response_id = r.response_id
             WHERE c.reason IS NULL AND r.status IN ('ok', 'partial_day')),
appended AS (SELECT reading_date, hour, plant_id, mwh FROM new_rows
             WHERE request_date IN (SELECT day FROM pending))
""" + select


BACKFILL_INGEST_SQL = _with_resolved("SELECT * FROM appended")

APPEND_READINGS_SQL = _with_resolved("""
SELECT reading_date, hour, plant_id, meter_id, mwh FROM meter_readings
UNION ALL
SELECT reading_date, hour, plant_id, CAST(NULL AS BIGINT), mwh FROM new_rows
""")

UPSERT_STORE_DAYS_SQL = _with_resolved("""
SELECT m.reading_date, m.hour, m.plant_id, m.meter_id, m.mwh FROM meter_readings m
WHERE NOT EXISTS (SELECT 1 FROM resolved r JOIN plant_units u ON r.fleet_id = u.fleet_id
                  WHERE r.status IN ('ok', 'partial_day') AND r.request_date = m.reading_date
                    AND u.plant_id = m.plant_id)
UNION ALL
SELECT reading_date, hour, plant_id, CAST(NULL AS BIGINT), mwh FROM new_rows
""")


def _mart_over_updated_store(select: str) -> str:
    from wattline.operators.mart import MONTHLY_BY_PLANT_SQL
    body = MONTHLY_BY_PLANT_SQL.replace("FROM meter_readings r", "FROM updated r")
    return _with_resolved(""",
updated AS (SELECT reading_date, plant_id, mwh FROM meter_readings
            UNION ALL SELECT reading_date, plant_id, mwh FROM appended),
monthly AS (""" + body + ")\n" + select)


REFETCHED_STORE_SQL = _with_resolved(""",
thin AS (SELECT s.day FROM spine s LEFT JOIN meter_readings m ON m.reading_date = s.day GROUP BY s.day
         HAVING count(m.reading_date) < 0.8 * 24 * (SELECT count(*) FROM plant_units))
SELECT m.reading_date, m.hour, m.plant_id, m.meter_id, m.mwh FROM meter_readings m
WHERE NOT EXISTS (SELECT 1 FROM resolved r JOIN plant_units u ON r.fleet_id = u.fleet_id
                  WHERE r.status IN ('ok', 'partial_day') AND r.request_date IN (SELECT day FROM thin)
                    AND r.request_date = m.reading_date AND u.plant_id = m.plant_id)
UNION ALL
SELECT reading_date, hour, plant_id, CAST(NULL AS BIGINT), mwh FROM new_rows WHERE request_date IN (SELECT day FROM thin)
""")

INCREMENTAL_MONTHLY_REFRESH_SQL = _mart_over_updated_store("SELECT * FROM monthly")

INGEST_AND_REPORT_SQL = _mart_over_updated_store("""
SELECT count(DISTINCT plant_id) AS plants, count(DISTINCT (year, month)) AS months,
       CAST(sum(mwh) * 0.001 AS DECIMAL(38,4)) AS gwh
FROM monthly
""")
