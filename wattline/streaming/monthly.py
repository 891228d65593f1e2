"""The monthly mart maintained from a stream of stored readings.

Readings may arrive in any order, rows of a month long after it.  Spark's
streaming aggregation keeps the exact running sum per plant-month in its
state store (checkpointed), and every micro-batch emits the sums it changed.
Each emitted sum is written under its epoch; the mart is the latest sum of
each plant-month, rounded only then, so a month's value is always the
rounding of its whole sum, never a sum of rounded parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.values import MONTH_MWH_TYPE, period_of
from wattline.operators.mart import PLANT_ATTRIBUTES, attach_plants, owned_readings
from wattline.schemas import METER_READINGS
from wattline.sources.store import read_or_empty

KEY = ["year", "month", "plant_id"]
_UPDATE_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("plant_id", T.LongType()), T.StructField("mwh_sum", T.DecimalType(28, 3)),
    T.StructField("epoch", T.LongType())])


def start_monthly_stream(spark: SparkSession, source: str, plants: DataFrame, sink: str,
                         checkpoint: str, files_per_trigger: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Streams readings landed under ``source`` into the per-epoch sums under ``sink``."""
    readings = (spark.readStream.schema(METER_READINGS).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(source))
    owned = owned_readings(readings.select("reading_date", "plant_id", "mwh"), plants)
    sums = (owned.groupBy(F.year("reading_date").alias("year"), F.month("reading_date").alias("month"),
                          "plant_id")
            .agg(F.sum("mwh").alias("mwh_sum")))

    def write_updates(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    writer = (sums.writeStream.outputMode("update").foreachBatch(write_updates)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_from_stream(spark: SparkSession, sink: str, plants: DataFrame) -> DataFrame:
    """The mart as of the latest epoch: each plant-month's latest exact sum, rounded."""
    updates = read_or_empty(spark, sink, _UPDATE_SCHEMA)
    latest = updates.groupBy(*KEY).agg(F.max_by("mwh_sum", "epoch").alias("mwh_sum"))
    sums = latest.select(*KEY, F.bround("mwh_sum", 1).cast(MONTH_MWH_TYPE).alias("mwh"))
    return attach_plants(sums, plants).select(
        *KEY, "mwh", *PLANT_ATTRIBUTES, period_of(F.col("year"), F.col("month")).alias("period"))
