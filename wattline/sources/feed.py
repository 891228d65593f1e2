"""Requesting hourly output from the outside feed, one batch of plants per day.

Each request row (batch, day, plant ids) is handed to a caller-supplied
``fetch`` inside a ``mapInArrow`` task; the request partitions bound how many
requests run at once.  Empty and failed replies are retried up to
``max_attempts``; a reply with rows ends the request.  Every attempt becomes
one output row, graded afterwards in Spark like any landed reply.

Fetching has side effects and Spark may re-run a task, so land the result
once (:func:`land_scan`) and let later steps read what was landed.

``fetch(fleet_id, day, plant_ids)`` returns a mapping with ``http_status``,
``fields`` (the field names of the reply rows, or None without a body) and
``rows`` (a list of mappings with ``date``, ``hour``, ``powerPlantName`` and
``total``, or an Arrow array of such structs, which is passed on as it is); an
exception counts as a failed attempt and its text is kept.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_ROW = T.StructType([T.StructField(n, T.StringType()) for n in
                          ("date", "hour", "powerPlantName", "total")])
SCAN_SCHEMA = T.StructType([
    T.StructField("fleet_id", T.LongType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(REPLY_ROW)),
])
_ARROW_ROW = pa.struct([(f.name, pa.string()) for f in REPLY_ROW.fields])
_ARROW_SCAN = pa.schema([
    ("fleet_id", pa.int64()), ("request_date", pa.date32()), ("attempt", pa.int32()),
    ("requested_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("error", pa.string()),
    ("fields", pa.list_(pa.string())), ("rows", pa.list_(_ARROW_ROW)),
])


def batch_requests(plants: DataFrame, start, as_of) -> DataFrame:
    """One request per batch and day from ``start`` to the day before ``as_of``.

    The plant ids of a batch (about fifty) travel with its requests; the days
    are generated per batch with ``sequence``.
    """
    batches = plants.groupBy("fleet_id").agg(F.sort_array(F.collect_list("plant_id")).alias("plant_ids"))
    first = F.lit(start).cast("date")
    last = F.date_sub(F.lit(as_of).cast("date"), 1)
    days = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    return batches.select("fleet_id", F.explode(days).alias("request_date"), "plant_ids")


def feed_scan(requests: DataFrame, fetch: Callable, max_attempts: int = 3,
              concurrency: int | None = None) -> DataFrame:
    """Runs every request through ``fetch``; one row per attempt (see ``SCAN_SCHEMA``)."""
    spread = requests.repartition(concurrency) if concurrency else requests

    def run(batches):
        import datetime as dt

        for batch in batches:
            asked = (batch.column(name).to_pylist() for name in ("fleet_id", "request_date", "plant_ids"))
            for fleet_id, day, plant_ids in zip(*asked):
                tries, replies = [], []
                for attempt in range(1, max_attempts + 1):
                    sent = dt.datetime.now(dt.timezone.utc)
                    try:
                        reply = fetch(fleet_id, day, plant_ids)
                        rows = reply.get("rows") or []
                        tries.append((fleet_id, day, attempt, sent, reply.get("http_status"), None, reply.get("fields")))
                    except Exception as err:
                        rows = None
                        tries.append((fleet_id, day, attempt, sent, None, str(err), None))
                    if isinstance(rows, pa.Array):
                        replies.append(pa.ListArray.from_arrays([0, len(rows)], rows.cast(_ARROW_ROW)))
                    else:
                        replies.append(pa.array([rows], pa.list_(_ARROW_ROW)))
                    if rows:
                        break
                columns = [pa.array(values, field.type) for values, field in zip(zip(*tries), _ARROW_SCAN)]
                yield pa.RecordBatch.from_arrays([*columns, pa.concat_arrays(replies)], schema=_ARROW_SCAN)

    return spread.mapInArrow(run, SCAN_SCHEMA)


def land_scan(scan: DataFrame, path: str, first_response_id: int = 1) -> None:
    """Writes a scan as the request log and reply rows under ``path``.

    Response ids are assigned here, once, so the landed log and rows agree.
    """
    numbered = scan.withColumn("response_id", F.monotonically_increasing_id() + first_response_id)
    numbered.write.mode("overwrite").parquet(f"{path}/scan")
    landed = scan.sparkSession.read.parquet(f"{path}/scan")
    landed.select("response_id", "fleet_id", F.lit(1).cast("bigint").alias("run_id"), "request_date",
                  "attempt", "requested_at", "http_status", "error", "fields") \
        .write.mode("overwrite").parquet(f"{path}/fetch_responses")
    landed.select("response_id", F.explode("rows").alias("row")).select("response_id", "row.*") \
        .write.mode("overwrite").parquet(f"{path}/feed_rows")
