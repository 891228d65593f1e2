"""Joins against dimension tables whose size is checked before broadcasting.

A broadcast is only safe when the small side has a proven bound.  The plant
list grows with the fleet, so every join against it first counts at most
``max_rows + 1`` of its rows (the scan stops early) and hints a broadcast only
under that bound; above it the join is left to a shuffle, where adaptive
execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  A plant row
# projected to the join columns is well under 200 bytes, so this stays below
# about 100 MB per executor.
BROADCAST_MAX_ROWS_CONF = "wattline.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


# Bound checks already made in this process, by plan and bound.  Dimension
# tables do not change while a job runs, so one check per plan is enough.
_CHECKED: dict[tuple[str, int, int], bool] = {}


def is_bounded(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one row more."""
    cap = broadcast_limit(df) if max_rows is None else max_rows
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), cap)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(cap + 1).count() <= cap
    return _CHECKED[key]


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within the bound."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df
