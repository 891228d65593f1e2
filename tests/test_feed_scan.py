"""The feed request runner: retries, stopping on rows, and landing what it fetched."""

import datetime as dt
import sys

import pyarrow as pa
from pyspark import cloudpickle
from rows import plants

from wattline.operators import attempts
from wattline.sources import feed


# The fetch below runs in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedFetch:
    """A made-up feed: batch 7 fails once then answers; batch 8 never returns rows."""

    def __init__(self):
        self.calls = {}

    def __call__(self, fleet_id, day, plant_ids):
        key = (fleet_id, day)
        self.calls[key] = self.calls.get(key, 0) + 1
        if fleet_id == 7 and self.calls[key] == 1:
            raise TimeoutError("read timed out")
        if fleet_id == 8:
            return {"http_status": 204, "fields": [], "rows": []}
        rows = [{"date": f"{day.isoformat()}T{h:02d}:00:00+03:00", "hour": f"{h:02d}:00",
                 "powerPlantName": f"TEST PLANT-X1-{pid}", "total": "1.5"}
                for pid in plant_ids for h in range(24)]
        return {"http_status": 200, "fields": ["date", "hour", "powerPlantName", "total"], "rows": rows}


def test_scan_retries_and_lands(spark, scratch):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "10", None, 7),
                       (3, "C", "Wind", "10", None, 8)])
    requests = feed.batch_requests(p, "2021-01-01", "2021-01-03")
    assert requests.count() == 4
    scan = feed.feed_scan(requests, ScriptedFetch(), max_attempts=3, concurrency=2)
    feed.land_scan(scan, f"{scratch}/landed")
    log = spark.read.parquet(f"{scratch}/landed/fetch_responses")
    rows = spark.read.parquet(f"{scratch}/landed/feed_rows")
    per_request = {(r.fleet_id, r.request_date): r.n for r in log.groupBy("fleet_id", "request_date")
                   .count().withColumnRenamed("count", "n").collect()}
    assert per_request == {(7, dt.date(2021, 1, 1)): 2, (7, dt.date(2021, 1, 2)): 2,
                           (8, dt.date(2021, 1, 1)): 3, (8, dt.date(2021, 1, 2)): 3}
    assert rows.count() == 2 * 2 * 24
    resolved = attempts.resolve_attempts(attempts.grade_replies(log, rows, p))
    got = {(r.fleet_id, r.request_date.day): r.status for r in resolved.collect()}
    assert got == {(7, 1): "ok", (7, 2): "ok", (8, 1): "empty_response", (8, 2): "empty_response"}
    assert feed.batch_requests(p, "2021-01-03", "2021-01-01").count() == 0


class ArrowFetch:
    """A made-up feed that answers with Arrow rows."""

    def __call__(self, fleet_id, day, plant_ids):
        rows = pa.array([{"date": str(day), "hour": "00:00", "powerPlantName": f"TEST-{p}", "total": None} for p in plant_ids])
        return {"http_status": 200, "fields": ["date"], "rows": rows.cast(pa.struct([(f.name, pa.string()) for f in rows.type]))}


def test_arrow_rows_are_passed_on(spark):
    p = plants(spark, [(1, "A", "Wind", "10", None, 7), (2, "B", "Wind", "10", None, 7)])
    reply = feed.feed_scan(feed.batch_requests(p, "2021-01-01", "2021-01-02"), ArrowFetch()).collect()
    assert [[tuple(row) for row in r.rows] for r in reply] == [
        [("2021-01-01", "00:00", "TEST-1", None), ("2021-01-01", "00:00", "TEST-2", None)]]
