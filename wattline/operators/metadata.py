"""The dataset description that ships with the reports: a field / value table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.attempts import summary_line
from wattline.operators.quality import DEFAULT_THRESHOLD, completeness, expected_rows


def dataset_metadata(readings: DataFrame, plants: DataFrame, problems: DataFrame, as_of,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Seven rows: pull date, coverage end, days, expected rows, complete and partial days
    and the non-OK fetch summary, numbered by ``position``."""
    pulled = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    stats = completeness(readings, plants, threshold)
    percent = f"{round(threshold * 100):d}%"
    end = F.date_sub(F.lit(pulled), 1)
    complete = F.concat(F.col("complete_days").cast("string"), F.lit(" / "), F.col("days").cast("string"),
                        F.lit("  ("), F.col("pct").cast("string"), F.lit("%)"))
    entries = [
        ("Date Pulled", F.date_format(F.lit(pulled), "yyyy-MM-dd")),
        ("Coverage End", F.date_format(end, "d MMMM yyyy")),
        ("Total days fetched", F.col("days").cast("string")),
        ("Expected rows/day", expected_rows(plants).cast("string")),
        (f"Complete days (>={percent})", complete),
        (f"Partial days (<{percent})", F.col("partial_days").cast("string")),
        ("Non-OK fetch results", summary_line(problems)),
    ]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("field"),
                              value.alias("value")) for i, (name, value) in enumerate(entries)])
    return stats.select(F.inline(rows))


def _metadata_sql() -> str:
    from wattline.operators.attempts import GRADED_CTE
    from wattline.operators.feed import CLASSIFIED_CTE
    return "WITH" + CLASSIFIED_CTE + "," + GRADED_CTE + """,
counted AS (SELECT status, count(*) AS days FROM resolved WHERE status <> 'ok' GROUP BY status),
summary AS (SELECT coalesce(string_agg(status || ': ' || CAST(days AS VARCHAR), ', '
                                       ORDER BY days DESC, status), 'None logged') AS line FROM counted),
per_day AS (SELECT reading_date, count(*) AS rows FROM meter_readings GROUP BY 1),
stats AS (SELECT count(*) AS days,
                 count(*) FILTER (WHERE rows >= 0.8 * (SELECT 24 * count(*) FROM plant_units)) AS complete
          FROM per_day),
pct AS (SELECT days, complete, CASE WHEN days > 0 THEN round_even(
          CAST(complete AS DOUBLE) / CAST(days AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 ELSE 0.0 END AS p
        FROM stats)
SELECT * FROM (VALUES
  (1, 'Date Pulled', '2026-01-19'),
  (2, 'Coverage End', '18 January 2026'),
  (3, 'Total days fetched', (SELECT CAST(days AS VARCHAR) FROM pct)),
  (4, 'Expected rows/day', (SELECT CAST(24 * count(*) AS VARCHAR) FROM plant_units)),
  (5, 'Complete days (>=80%)', (SELECT CAST(complete AS VARCHAR) || ' / ' || CAST(days AS VARCHAR)
                                      || '  (' || CAST(p AS VARCHAR) || '%)' FROM pct)),
  (6, 'Partial days (<80%)', (SELECT CAST(days - complete AS VARCHAR) FROM pct)),
  (7, 'Non-OK fetch results', (SELECT line FROM summary))
) t(position, field, value)
"""


DATASET_METADATA_SQL = _metadata_sql()
