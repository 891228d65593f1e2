"""Taking older history, kept as lines of CSV files, into the day store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.sources import store as stores
from wattline.sources.csv_history import parse_lines, write_rejects
from wattline.sources.store import DayStore


def import_history(store: DayStore, lines: DataFrame, rejects: str, staged: str) -> DataFrame:
    """Appends the readings of days the store lacks, and returns them.

    Broken lines go to ``rejects`` with file name and reason.  The new rows are
    staged first, as the store's days change with the write; a second import
    finds all days stored and appends nothing.
    """
    parsed = parse_lines(lines)
    write_rejects(parsed, rejects)
    # Days are bounded by the calendar, so the day list is safe to broadcast.
    held = F.broadcast(store.readings().select("reading_date").distinct())
    new = parsed.where(F.col("reason").isNull()).join(held, "reading_date", "left_anti")
    stores.write_table(new.select("reading_date", "hour", "plant_id", "mwh"), staged)
    appended = store.spark.read.parquet(staged)
    store.replace_days(appended)
    return appended


IMPORT_CSV_HISTORY_SQL = r"""
WITH split AS (SELECT list_transform(string_split(header, ','), lambda x: trim(x)) AS names,
                      list_transform(string_split(line, ','), lambda x: trim(x)) AS parts FROM history_lines),
named AS (SELECT parts[list_position(names, 'date')] AS d, parts[list_position(names, 'hour')] AS h,
                 parts[list_position(names, 'pp_id')] AS p, parts[list_position(names, 'production_mwh')] AS m
          FROM split WHERE names <> parts AND len(names) = len(parts)),
typed AS (SELECT CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(left(d, 10) AS DATE) END AS reading_date,
                 nullif(h, '') AS hour, CASE WHEN regexp_full_match(p, '-?\d+(\.0*)?') THEN TRY_CAST(string_split(p, '.')[1] AS BIGINT) END AS plant_id,
                 TRY_CAST(nullif(m, '') AS DECIMAL(18,3)) AS mwh, m = '' OR regexp_full_match(m, '-?\d+(\.\d{1,3})?') AS fine FROM named)
SELECT reading_date, hour, plant_id, mwh FROM typed
WHERE fine AND reading_date IS NOT NULL AND plant_id IS NOT NULL AND reading_date NOT IN (SELECT reading_date FROM meter_readings)
"""
