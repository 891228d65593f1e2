"""Stored output and landed replies held against each other and against what the feed announced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.operators.attempts import GRADED_CTE
from wattline.operators.feed import CLASSIFIED_CTE, normalize_feed
from wattline.schemas import OK, PARTIAL

TOTAL_TYPE = "decimal(28,3)"


def feed_revisions(readings: DataFrame, resolved: DataFrame, feed: DataFrame, plants: DataFrame) -> DataFrame:
    """Stored against fed output per plant and day, for days with a usable reply and stored rows.

    Both sides are summed per hour before they meet, so hot plants and
    repeated rows are folded inside each task.
    """
    # Days are bounded by the calendar, so the day list is safe to broadcast.
    days = F.broadcast(readings.select(F.col("reading_date").alias("request_date")).distinct())
    usable = (resolved.where(F.col("status").isin(OK, PARTIAL)).join(days, "request_date", "left_semi")
              .select("response_id", "fleet_id", F.col("request_date").alias("reading_date")))
    members = small_side(plants.select("plant_id", "fleet_id"))

    def hourly(rows: DataFrame, keys: list[str], side: str) -> DataFrame:
        sums = rows.groupBy(*keys, "reading_date", "plant_id", "hour").agg(F.sum("mwh").alias("mwh"))
        asked = sums.join(members, "plant_id").join(usable, [*keys, "reading_date", "fleet_id"], "left_semi")
        return asked.select("reading_date", "plant_id", "hour", "mwh", F.lit(side).alias("side"))

    asked_days = F.broadcast(usable.select("reading_date").distinct())
    stored = hourly(readings.join(asked_days, "reading_date", "left_semi"), [], "stored")
    fed = hourly(normalize_feed(feed, plants), ["response_id"], "fed")

    def of(side: str) -> F.Column:
        return F.sum(F.when(F.col("side") == side, F.col("mwh"))).cast(TOTAL_TYPE).alias(f"{side}_sum")

    def has(side: str) -> F.Column:
        return (F.count_if(F.col("side") == side) > 0).alias(side)

    hours = stored.unionByName(fed).groupBy("reading_date", "plant_id", "hour").agg(of("stored"), of("fed"), has("stored"), has("fed"))
    timed = F.col("hour").isNotNull()
    both = F.col("stored") & F.col("fed")
    per_day = hours.groupBy("reading_date", "plant_id").agg(
        F.sum("stored_sum").cast(TOTAL_TYPE).alias("stored_mwh"), F.sum("fed_sum").cast(TOTAL_TYPE).alias("feed_mwh"),
        F.count_if(timed & both & ~F.col("stored_sum").eqNullSafe(F.col("fed_sum"))).alias("changed_hours"),
        F.count_if(timed & ~F.col("stored")).alias("missing_hours"), F.count_if(timed & ~F.col("fed")).alias("extra_hours"))
    return per_day.select("reading_date", "plant_id", "stored_mwh", "feed_mwh", (F.col("feed_mwh") - F.col("stored_mwh")).cast(TOTAL_TYPE).alias("diff_mwh"),
                          "changed_hours", "missing_hours", "extra_hours")


def truncated_replies(graded: DataFrame, feed: DataFrame, announced: DataFrame) -> DataFrame:
    """Rows received against rows announced for every reply: a shortfall was lost on the way."""
    received = feed.groupBy("response_id").agg(F.count(F.lit(1)).alias("received"))
    rows = (graded.join(received, "response_id", "left")
            .join(announced.select("response_id", F.col("sent_rows").alias("sent")), "response_id", "left")
            .withColumn("received", F.coalesce("received", F.lit(0).cast("bigint"))))
    lost = F.col("sent") - F.col("received")
    delivery = F.when(lost.isNull(), "unknown").when(lost > 0, "truncated").when(lost < 0, "surplus").otherwise("complete")
    return rows.select("response_id", "fleet_id", "request_date", "status", "received", "sent", lost.alias("lost"), delivery.alias("delivery"))


_REPLIES = "WITH" + CLASSIFIED_CTE + "," + GRADED_CTE

TRUNCATED_REPLIES_SQL = _REPLIES + """,
got AS (SELECT response_id, count(*) AS n FROM feed_rows GROUP BY 1)
SELECT g.response_id, g.fleet_id, g.request_date, g.status, coalesce(f.n, 0) AS received, c.sent_rows AS sent,
       c.sent_rows - coalesce(f.n, 0) AS lost,
       CASE WHEN c.sent_rows IS NULL THEN 'unknown' WHEN coalesce(f.n, 0) < c.sent_rows THEN 'truncated'
            WHEN coalesce(f.n, 0) > c.sent_rows THEN 'surplus' ELSE 'complete' END AS delivery
FROM graded g LEFT JOIN got f ON g.response_id = f.response_id LEFT JOIN reply_counts c ON g.response_id = c.response_id
"""

FEED_REVISIONS_SQL = _REPLIES + """,
asked AS (SELECT response_id, fleet_id, request_date FROM resolved
          WHERE status IN ('ok', 'partial_day') AND request_date IN (SELECT reading_date FROM meter_readings)),
stored AS (SELECT m.reading_date, m.plant_id, m.hour, sum(m.mwh) AS mwh
           FROM meter_readings m JOIN plant_units u ON m.plant_id = u.plant_id
           JOIN asked a ON a.fleet_id = u.fleet_id AND a.request_date = m.reading_date GROUP BY ALL),
fed AS (SELECT c.reading_date, c.plant_id, c.hour, sum(c.mwh) AS mwh
        FROM classified c JOIN asked a ON a.response_id = c.response_id AND a.request_date = c.reading_date
        JOIN plant_units u ON u.plant_id = c.plant_id AND u.fleet_id = a.fleet_id WHERE c.reason IS NULL GROUP BY ALL),
hours AS (SELECT coalesce(s.reading_date, f.reading_date) AS reading_date, coalesce(s.plant_id, f.plant_id) AS plant_id,
                 coalesce(s.hour, f.hour) AS hour, s.mwh AS s, f.mwh AS f, s.plant_id IS NOT NULL AS has_s, f.plant_id IS NOT NULL AS has_f
          FROM stored s FULL JOIN fed f ON s.reading_date = f.reading_date AND s.plant_id = f.plant_id AND s.hour IS NOT DISTINCT FROM f.hour)
SELECT reading_date, plant_id, sum(s) AS stored_mwh, sum(f) AS feed_mwh, sum(f) - sum(s) AS diff_mwh,
       count(*) FILTER (WHERE hour IS NOT NULL AND has_s AND has_f AND s IS DISTINCT FROM f) AS changed_hours,
       count(*) FILTER (WHERE hour IS NOT NULL AND NOT has_s) AS missing_hours,
       count(*) FILTER (WHERE hour IS NOT NULL AND NOT has_f) AS extra_hours
FROM hours GROUP BY 1, 2
"""
