"""Stored tables: the hourly history by day, the problem log, reports and quarantine.

The hourly store keeps whole days.  New or rewritten days go to a Parquet
folder partitioned by ``reading_date`` with dynamic partition overwrite, so a
write replaces exactly the days it carries and leaves every other day's files
alone; re-running a write changes nothing.  Each written day also holds one
marker row, so a day rewritten to hold no readings still replaces what was
there before; readers drop the markers.

A store may sit on top of a read-only base history (for example a table
another team owns): a day written here hides that day of the base.  Rows added
to a day come without a marker, so they hide nothing and rewrite nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.schemas import METER_READINGS, PROBLEM_LOG

READING_COLUMNS = [f.name for f in METER_READINGS.fields]
MARKER = "day_marker"

_STORE_SCHEMA = T.StructType(
    [f for f in METER_READINGS.fields if f.name != "reading_date"]
    + [T.StructField(MARKER, T.BooleanType()), T.StructField("reading_date", T.DateType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The dataset at ``path`` with ``schema``; no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def replace_partitions(rows: DataFrame, keys: DataFrame, path: str, partition_cols: list[str],
                       marker_col: str) -> None:
    """Replaces the partitions named by ``keys`` under ``path`` with ``rows``.

    Every key also gets one marker row, so a partition rewritten to hold no
    rows still replaces its old files.  ``rebalance`` lets adaptive execution
    split a large partition over several files and merge small ones, instead
    of one task writing a whole partition.
    """
    data = rows.withColumn(marker_col, F.lit(False))
    markers = keys.select(*partition_cols).distinct()
    for field in data.columns:
        if field not in partition_cols and field != marker_col:
            markers = markers.withColumn(field, F.lit(None).cast(data.schema[field].dataType))
    markers = markers.withColumn(marker_col, F.lit(True))
    out = data.unionByName(markers.select(*data.columns)).hint("rebalance", *partition_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_whole_days(rows: DataFrame, days: DataFrame, path: str, day_col: str,
                     marker_col: str) -> None:
    """Replaces the day partitions of ``days`` under ``path`` with ``rows``."""
    replace_partitions(rows, days.select(F.col(days.columns[0]).alias(day_col)), path, [day_col],
                       marker_col)


def _with_meter(rows: DataFrame) -> DataFrame:
    if "meter_id" not in rows.columns:
        rows = rows.withColumn("meter_id", F.lit(None).cast("bigint"))
    return rows.select(*READING_COLUMNS)


class DayStore:
    """Hourly readings kept as whole days under ``path``, over an optional base table."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base.select(*READING_COLUMNS) if base is not None else None

    def _written(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, _STORE_SCHEMA)

    def written_days(self) -> DataFrame:
        """Days held whole in the store's own folder."""
        return self._written().where(F.col(MARKER)).select("reading_date").distinct()

    def written_rows(self) -> DataFrame:
        return self._written().where(~F.col(MARKER)).select(*READING_COLUMNS)

    def readings(self) -> DataFrame:
        """Every stored reading: written days and added rows, plus base days not rewritten."""
        stored = self._written()  # read once: each read lists the folders of all days
        written = stored.where(~F.col(MARKER)).select(*READING_COLUMNS)
        if self.base is None:
            return written
        # Days are bounded by the calendar, so the day list is safe to broadcast.
        whole = stored.where(F.col(MARKER)).select("reading_date").distinct()
        return self.base.join(F.broadcast(whole), "reading_date", "left_anti").unionByName(written)

    def add_rows(self, rows: DataFrame) -> None:
        """Adds ``rows`` to their days and leaves all stored rows where they are; missing ``meter_id`` is null.

        Doing it twice adds them twice.  ``rows`` must not be read from this store.
        """
        # A file per day costs more than its few rows, so a set number of ranges keeps all tasks busy.
        tasks = 3 * self.spark.sparkContext.defaultParallelism
        (_with_meter(rows).withColumn(MARKER, F.lit(False)).repartitionByRange(tasks, "reading_date", "plant_id")
         .write.mode("append").partitionBy("reading_date").parquet(self.path))

    def replace_days(self, rows: DataFrame, days: DataFrame | None = None) -> None:
        """Writes ``rows`` as the whole content of their days (and of ``days``, if given).

        ``rows`` must hold every reading of those days; missing ``meter_id``
        is filled with null.
        """
        data = _with_meter(rows)
        day_list = data.select("reading_date")
        if days is not None:
            day_list = day_list.unionByName(days.select(F.col(days.columns[0]).alias("reading_date")))
        replace_partitions(data, day_list, self.path, ["reading_date"], MARKER)


def write_problem_log(problems: DataFrame, path: str) -> None:
    """Replaces the whole problem log at ``path``."""
    problems.select(*[f.name for f in PROBLEM_LOG.fields]).write.mode("overwrite").parquet(path)


def read_problem_log(spark: SparkSession, path: str) -> DataFrame:
    """The problem log with its declared schema; an absent log reads as empty."""
    return read_or_empty(spark, path, PROBLEM_LOG)


_DAY_LOG_SCHEMA = T.StructType(
    [f for f in PROBLEM_LOG.fields if f.name != "day"]
    + [T.StructField(MARKER, T.BooleanType()), T.StructField("day", T.DateType())])


def replace_log_days(problems: DataFrame, days: DataFrame, path: str) -> None:
    """Replaces the problem-log entries of ``days`` (a day-partitioned log)."""
    write_whole_days(problems.select(*[f.name for f in PROBLEM_LOG.fields]), days, path, "day", MARKER)


def read_day_log(spark: SparkSession, path: str) -> DataFrame:
    log = read_or_empty(spark, path, _DAY_LOG_SCHEMA)
    return log.where(~F.col(MARKER)).select(*[f.name for f in PROBLEM_LOG.fields])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces the table at ``path`` (one folder per table, so others are untouched)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(report, rows) for each written table, counted from what is on disk."""
    parts = [spark.read.parquet(path).select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
             for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_readings(readings: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes hourly history partitioned by day, replacing only the days it carries.

    ``fmt`` is ``parquet`` or ``csv`` (CSV gets a header row).
    """
    writer = (readings.select(*READING_COLUMNS).hint("rebalance", "reading_date").write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("reading_date"))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
