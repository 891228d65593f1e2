"""Small hand-built tables for unit tests (all names and figures are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wattline.schemas import FEED_ROWS, FETCH_RESPONSES, METER_READINGS, PLANT_UNITS, PUBLISHED_OUTPUT


def D(text) -> Decimal:
    return Decimal(str(text))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def plants(spark, rows):
    """rows: (plant_id, name, fuel, capacity, owned_until, fleet_id[, complex_id])."""
    full = []
    for r in rows:
        pid, name, fuel, cap, until, fleet = r[:6]
        complex_id = r[6] if len(r) > 6 else pid
        full.append((pid, name, fuel, None if cap is None else D(cap), "Testova", complex_id,
                     None if until is None else day(until), fleet))
    return spark.createDataFrame(full, PLANT_UNITS)


def readings(spark, rows):
    """rows: (date, hour, plant_id, mwh[, meter_id])."""
    full = [(day(d), h, p, None if m is None else D(m), r[4] if len(r) > 4 else p * 10)
            for r in rows for d, h, p, m in [r[:4]]]
    ordered = [(d, h, p, meter, m) for d, h, p, m, meter in full]
    return spark.createDataFrame(ordered, METER_READINGS)


def responses(spark, rows):
    """rows: (response_id, fleet_id, run_id, date, attempt, requested_at, error, fields)."""
    full = [(rid, fleet, run, day(d), att, dt.datetime.fromisoformat(at), None if err is None else 500,
             err, fields) for rid, fleet, run, d, att, at, err, fields in rows]
    return spark.createDataFrame(full, FETCH_RESPONSES)


def feed(spark, rows):
    """rows: (response_id, date, hour, powerPlantName, total)."""
    return spark.createDataFrame(rows, FEED_ROWS)


def published(spark, rows):
    """rows: (year, fuel_type, reported_gwh, edition)."""
    return spark.createDataFrame([(y, f, None if g is None else D(g), e) for y, f, g, e in rows],
                                 PUBLISHED_OUTPUT)
