"""How each backfill run changed the monthly output per plant.

A run only changes the batch-days it asked for.  Each batch-day therefore
becomes a short list of steps, one per run with replies, and a step takes away
the rows of the reply that stood before and adds those of the new one.  Summed
over runs these steps give every plant-month before and after each run, without
resolving all earlier replies again for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.operators.attempts import DEFAULT_MAX_ATTEMPTS, GRADED_CTE
from wattline.operators.feed import CLASSIFIED_CTE, normalize_feed
from wattline.operators.mart import owned_readings
from wattline.schemas import OK, PARTIAL, SCHEMA

TOTAL_TYPE = "decimal(28,3)"


def run_steps(graded: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """(place, run_id, response_id, sign): replies that start (1) or cease (-1) to count with a run.

    ``place`` orders the runs by their latest request, then their id.
    """
    runs = graded.groupBy("run_id").agg(F.max("requested_at").alias("ended")).select("run_id", F.struct("ended", "run_id").alias("place"))
    ends_day = F.col("status").isin(OK, PARTIAL, SCHEMA) & (F.col("attempt") <= max_attempts)
    first = F.min_by(F.struct("response_id", "status"), F.when(ends_day, F.col("attempt")))
    tried = graded.groupBy("fleet_id", "request_date", "run_id").agg(F.max("requested_at").alias("asked"), first.alias("first"))
    usable = F.when(F.col("first.status").isin(OK, PARTIAL), F.col("first.response_id"))
    placed = tried.select("fleet_id", "request_date", "run_id", "asked", usable.alias("reply")).join(small_side(runs), "run_id")
    batch_day = Window.partitionBy("fleet_id", "request_date").orderBy("place")
    # Of all runs so far, the one that asked last for this batch-day decides.
    current = placed.withColumn("now", F.max_by(F.struct("reply"), "asked").over(batch_day)["reply"])
    steps = current.withColumn("before", F.lag("now").over(batch_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    both = F.array(F.struct(F.col("now").alias("response_id"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("response_id"), F.lit(-1).alias("sign")))
    return steps.select("place", "run_id", F.inline(both)).where(F.col("response_id").isNotNull())


def output_revisions(graded: DataFrame, feed: DataFrame, plants: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Plant-months whose output differs after a run from what it was before; null means no rows."""
    kept = owned_readings(normalize_feed(feed, plants), plants)
    by_reply = kept.groupBy("response_id", "plant_id", F.year("reading_date").alias("year"), F.month("reading_date").alias("month")).agg(
        F.sum("mwh").alias("mwh"), F.count(F.lit(1)).alias("rows"))
    changes = run_steps(graded, max_attempts).join(by_reply, "response_id").groupBy("place", "run_id", "plant_id", "year", "month").agg(
        F.sum(F.col("mwh") * F.col("sign")).alias("mwh"), F.sum(F.col("rows") * F.col("sign")).alias("rows"))
    plant_month = Window.partitionBy("plant_id", "year", "month").orderBy("place")
    after = F.when(F.sum("rows").over(plant_month) > 0, F.sum("mwh").over(plant_month)).cast(TOTAL_TYPE)
    states = changes.withColumn("after_mwh", after)
    traced = states.withColumn("before_mwh", F.lag("after_mwh").over(plant_month))
    return traced.where(~F.col("before_mwh").eqNullSafe(F.col("after_mwh"))).select(
        "run_id", "plant_id", "year", "month", "before_mwh", "after_mwh")


OUTPUT_REVISIONS_SQL = "WITH" + CLASSIFIED_CTE + "," + GRADED_CTE + """,
runs AS (SELECT run_id, row_number() OVER (ORDER BY max(requested_at), run_id) AS place FROM graded GROUP BY run_id),
known AS (SELECT r.place AS after_run, g.* FROM graded g JOIN runs o ON g.run_id = o.run_id JOIN runs r ON o.place <= r.place),
newest AS (SELECT after_run, fleet_id, request_date, arg_max(run_id, requested_at) AS run_id FROM known GROUP BY 1, 2, 3),
chosen AS (SELECT k.after_run, k.fleet_id, k.request_date,
                  arg_min(k.response_id, k.attempt) FILTER (WHERE k.status IN ('ok', 'partial_day', 'schema_mismatch')) AS response_id
           FROM known k JOIN newest n USING (after_run, fleet_id, request_date, run_id) WHERE k.attempt <= 3 GROUP BY 1, 2, 3),
state AS (SELECT c.after_run, f.plant_id, year(f.reading_date) AS year, month(f.reading_date) AS month, sum(f.mwh) AS mwh
          FROM chosen c JOIN graded g ON c.response_id = g.response_id AND g.status IN ('ok', 'partial_day')
          JOIN classified f ON f.response_id = c.response_id AND f.reason IS NULL JOIN plant_units u ON u.plant_id = f.plant_id
          WHERE u.owned_until IS NULL OR f.reading_date <= u.owned_until GROUP BY 1, 2, 3, 4),
cells AS (SELECT DISTINCT plant_id, year, month FROM state),
traced AS (SELECT r.run_id, c.*, b.mwh AS before_mwh, a.mwh AS after_mwh FROM cells c CROSS JOIN runs r
           LEFT JOIN state a ON a.after_run = r.place AND a.plant_id = c.plant_id AND a.year = c.year AND a.month = c.month
           LEFT JOIN state b ON b.after_run = r.place - 1 AND b.plant_id = c.plant_id AND b.year = c.year AND b.month = c.month)
SELECT run_id, plant_id, year, month, before_mwh, after_mwh FROM traced WHERE before_mwh IS DISTINCT FROM after_mwh
"""
