"""Grading feed requests: each reply's outcome, each batch-day's final status,
the problem log, the retry backlog and the status summary.

A batch-day is one request batch (``fleet_id``) on one local day.  Its
attempts are graded one by one; the run with the latest request supersedes
earlier runs, and within it empty and error replies are retried while the
first ok, partial or schema-mismatch reply ends the day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.operators.feed import reply_row_counts
from wattline.schemas import EMPTY, ERROR, OK, PARTIAL, REQUIRED_FIELDS, SCHEMA

HOURS_PER_DAY = 24
DEFAULT_THRESHOLD = 0.8
DEFAULT_MAX_ATTEMPTS = 3
ERROR_DETAIL_CHARS = 120
OUTCOME_COLUMNS = ["response_id", "fleet_id", "run_id", "request_date", "attempt",
                   "kept_rows", "expected_rows", "status"]
DECISION_COLUMNS = ["fleet_id", "request_date", "run_id", "attempt", "response_id", "status"]


def grade_replies(responses: DataFrame, feed: DataFrame, plants: DataFrame,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every distinct reply with its row counts, expected rows and status.

    A reply logged twice counts once.  Expected rows are 24 per plant of the
    reply's batch.  Keeps the request time, error and fields for later steps.
    """
    counts = reply_row_counts(feed, plants).select("response_id", "feed_rows", "kept_rows")
    return grade_counted(responses, counts, plants, threshold)


def grade_counted(responses: DataFrame, counts: DataFrame, plants: DataFrame,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Grades replies from per-reply ``feed_rows`` and ``kept_rows`` counts."""
    replies = responses.dropDuplicates(["response_id"])
    batches = plants.groupBy("fleet_id").agg((F.count(F.lit(1)) * HOURS_PER_DAY).alias("expected_rows"))
    joined = (replies.join(counts.select("response_id", "feed_rows", "kept_rows"), "response_id", "left")
              .join(small_side(batches), "fleet_id", "left"))
    kept = F.coalesce(F.col("kept_rows"), F.lit(0).cast("bigint"))
    expected = F.coalesce(F.col("expected_rows"), F.lit(0).cast("bigint"))
    lacks_field = F.col("fields").isNull() | F.exists(
        F.array(*[F.lit(f) for f in REQUIRED_FIELDS]), lambda f: ~F.array_contains(F.col("fields"), f))
    need = expected.cast("decimal(20,0)") * F.lit(Decimal(str(threshold)))
    status = (F.when(F.col("error").isNotNull(), ERROR)
              .when(F.coalesce(F.col("feed_rows"), F.lit(0)) == 0, EMPTY)
              .when(lacks_field, SCHEMA)
              .when(kept < need, PARTIAL)
              .otherwise(OK))
    return joined.select("response_id", "fleet_id", "run_id", "request_date", "attempt",
                         kept.alias("kept_rows"), expected.alias("expected_rows"), status.alias("status"),
                         "requested_at", "error", "fields")


def response_outcomes(graded: DataFrame) -> DataFrame:
    return graded.select(*OUTCOME_COLUMNS)


def resolve_attempts(graded: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """The deciding reply of every batch-day, with the reply's own columns kept.

    A batch-day has a handful of attempts, so the window and the aggregate
    (both keyed by batch and day, sharing one shuffle) hold small groups.
    """
    batch_day = Window.partitionBy("fleet_id", "request_date")
    latest_run = F.max_by("run_id", "requested_at").over(batch_day)
    current = (graded.withColumn("_latest_run", latest_run)
               .where((F.col("run_id") == F.col("_latest_run")) & (F.col("attempt") <= max_attempts)))
    reply = F.struct(*[c for c in graded.columns if c not in ("fleet_id", "request_date")])
    ends_day = F.col("status").isin(OK, PARTIAL, SCHEMA)
    decided = current.groupBy("fleet_id", "request_date").agg(
        F.coalesce(F.min_by(reply, F.when(ends_day, F.col("attempt"))),
                   F.max_by(reply, F.col("attempt"))).alias("reply"))
    return decided.select("fleet_id", "request_date", "reply.*")


def decisions(resolved: DataFrame) -> DataFrame:
    return resolved.select(*DECISION_COLUMNS)


def _detail() -> F.Column:
    fields = F.concat(F.lit("fields=["), F.array_join(F.coalesce(F.col("fields"), F.array()), ", "),
                      F.lit("]"))
    return (F.when(F.col("status") == PARTIAL,
                   F.format_string("%d of about %d rows kept", F.col("kept_rows"), F.col("expected_rows")))
            .when(F.col("status") == ERROR, F.substring(F.col("error"), 1, ERROR_DETAIL_CHARS))
            .when(F.col("status") == EMPTY,
                  F.format_string("no rows returned after %d attempts", F.col("attempt")))
            .when(F.col("status") == SCHEMA, fields))


def problem_days(resolved: DataFrame) -> DataFrame:
    """Every batch-day whose final status is not ok, with a short explanation."""
    return resolved.where(F.col("status") != OK).select(
        "fleet_id", F.col("request_date").alias("day"), "status", _detail().alias("detail"))


def retry_backlog(problems: DataFrame, limit: int = 5) -> DataFrame:
    """Error and empty batch-days; ``rerun`` advises another run beyond ``limit`` of them."""
    retry = problems.where(F.col("status").isin(ERROR, EMPTY))
    many = retry.select(F.count(F.lit(1)) > limit).scalar()
    return retry.select("fleet_id", "day", "status", many.alias("rerun"))


NONE_LOGGED = "None logged"


def status_counts(problems: DataFrame) -> DataFrame:
    """Problem batch-days per status, most frequent first, and a one-line summary.

    There are five statuses at most, so the ordering window is tiny.  With no
    problem days the result is a single placeholder row.
    """
    counts = problems.groupBy("status").agg(F.count(F.lit(1)).alias("days"))
    order = Window.orderBy(F.col("days").desc(), F.col("status").asc())
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    parts = ranked.select(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "status", "days"))),
                    lambda s: F.concat(s["status"], F.lit(": "), s["days"].cast("string"))), ", ")).scalar()
    listed = ranked.select("status", "days", "position", parts.alias("summary"))
    spark = problems.sparkSession
    nothing = counts.select(F.count(F.lit(1)) == 0).scalar()
    placeholder = spark.range(1).where(nothing).select(
        F.lit(None).cast("string").alias("status"), F.lit(0).cast("bigint").alias("days"),
        F.lit(None).cast("int").alias("position"), F.lit(NONE_LOGGED).alias("summary"))
    return listed.unionByName(placeholder)


def summary_line(problems: DataFrame) -> F.Column:
    """The status summary as a scalar subquery."""
    return status_counts(problems).select(F.first("summary")).scalar()


GRADED_CTE = """
replies AS (SELECT DISTINCT ON (response_id) * FROM fetch_responses),
counts AS (SELECT response_id, count(*) AS feed_rows, count(*) FILTER (WHERE reason IS NULL) AS kept_rows
           FROM classified GROUP BY response_id),
batches AS (SELECT fleet_id, 24 * count(*) AS expected_rows FROM plant_units GROUP BY fleet_id),
graded AS (
  SELECT r.response_id, r.fleet_id, r.run_id, r.request_date, r.attempt,
         coalesce(c.kept_rows, 0) AS kept_rows, coalesce(b.expected_rows, 0) AS expected_rows,
         CASE WHEN r.error IS NOT NULL THEN 'api_error'
              WHEN coalesce(c.feed_rows, 0) = 0 THEN 'empty_response'
              WHEN r.fields IS NULL OR NOT list_has_all(r.fields, ['date', 'hour', 'powerPlantName', 'total'])
                THEN 'schema_mismatch'
              WHEN coalesce(c.kept_rows, 0) < 0.8 * coalesce(b.expected_rows, 0) THEN 'partial_day'
              ELSE 'ok' END AS status,
         r.requested_at
  FROM replies r LEFT JOIN counts c ON r.response_id = c.response_id
  LEFT JOIN batches b ON r.fleet_id = b.fleet_id),
latest AS (SELECT fleet_id, request_date, arg_max(run_id, requested_at) AS run_id
           FROM graded GROUP BY fleet_id, request_date),
current_run AS (SELECT g.* FROM graded g JOIN latest l
                ON g.fleet_id = l.fleet_id AND g.request_date = l.request_date AND g.run_id = l.run_id
                WHERE g.attempt <= 3),
decided AS (
  SELECT fleet_id, request_date,
         coalesce(arg_min(response_id, attempt) FILTER (WHERE status IN ('ok', 'partial_day', 'schema_mismatch')),
                  arg_max(response_id, attempt)) AS response_id
  FROM current_run GROUP BY fleet_id, request_date),
resolved AS (SELECT g.fleet_id, g.request_date, g.run_id, g.attempt, g.response_id, g.status
             FROM decided d JOIN graded g ON d.response_id = g.response_id)
"""


def _graded_sql(select: str) -> str:
    from wattline.operators.feed import CLASSIFIED_CTE
    return "WITH" + CLASSIFIED_CTE + "," + GRADED_CTE + select


RESPONSE_OUTCOMES_SQL = _graded_sql("""
SELECT response_id, fleet_id, run_id, request_date, attempt, kept_rows, expected_rows, status FROM graded
""")

RESOLVE_ATTEMPTS_SQL = _graded_sql("SELECT * FROM resolved")

RETRY_BACKLOG_SQL = _graded_sql("""
SELECT fleet_id, request_date AS day, status,
       (SELECT count(*) FROM resolved WHERE status IN ('api_error', 'empty_response')) > 5 AS rerun
FROM resolved WHERE status IN ('api_error', 'empty_response')
""")

STATUS_COUNTS_SQL = _graded_sql(""",
counted AS (SELECT status, count(*) AS days FROM resolved WHERE status <> 'ok' GROUP BY status),
ranked AS (SELECT status, days, CAST(row_number() OVER (ORDER BY days DESC, status) AS INTEGER) AS position
           FROM counted)
SELECT status, days, position,
       (SELECT string_agg(status || ': ' || CAST(days AS VARCHAR), ', ' ORDER BY position) FROM ranked) AS summary
FROM ranked
UNION ALL
SELECT NULL, 0, NULL, 'None logged' WHERE NOT EXISTS (SELECT 1 FROM ranked)
""")
