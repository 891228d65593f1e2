"""Takes output that listed plants delivered under another feed id into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.joins import small_side
from wattline.operators import annual, mart, renumbering
from wattline.operators.reconcile import reconcile
from wattline.sources import store as stores
from wattline.sources.store import DayStore


def recover_renumbered_output(store: DayStore, market: DataFrame, catalog: DataFrame, plants: DataFrame,
                              reported: DataFrame, folder: str) -> DataFrame:
    """The published figures against the store before and after it took in the recovered rows.

    The ids behind the rows are written to ``folder/renumbered`` for review.
    Everything is judged and staged before the store changes; its own rows stay,
    and a second run finds no gap to fill.
    """
    spark = store.spark
    coded = renumbering.coded_readings(market, catalog, plants)
    stores.write_table(renumbering.gap_days(coded, store.readings()), f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    stores.write_table(renumbering.renumbered_plants(days), f"{folder}/renumbered")
    found = spark.read.parquet(f"{folder}/renumbered")
    stores.write_table(renumbering.recovered_readings(coded, days, found), f"{folder}/recovered")

    recovered = spark.read.parquet(f"{folder}/recovered")

    def compared(name: str, monthly: DataFrame) -> DataFrame:
        stores.write_table(reconcile(annual.annual_by_fuel(monthly), reported), f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}").select(
            "year", "fuel_type", "reported_gwh", F.col("actual_gwh").alias(f"{name}_gwh"), F.col("diff_gwh").alias(f"{name}_diff"))

    stores.write_table(mart.monthly_by_plant(store.readings(), plants), f"{folder}/months")
    months = spark.read.parquet(f"{folder}/months")
    before = compared("before", months)
    store.add_rows(recovered)
    # Only plants that got rows have other months than before.
    changed = small_side(recovered.select("plant_id").distinct())
    rebuilt = mart.monthly_by_plant(store.readings().join(changed, "plant_id", "left_semi"), plants)
    after = compared("after", months.join(changed, "plant_id", "left_anti").unionByName(rebuilt))
    # Both tables have one row per published figure.
    rows = before.join(F.broadcast(after.drop("reported_gwh")), ["year", "fuel_type"])
    return rows.select("year", "fuel_type", "reported_gwh", "before_gwh", "after_gwh", "before_diff", "after_diff")
