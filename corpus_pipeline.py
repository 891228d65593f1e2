"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept.  Its result is written as Parquet and read again for the next stage.
The folder holds the documents, the toxicity labels and the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattline.llm.decontamination import drop_contaminated
from wattline.llm.exact_dedup import drop_exact_duplicates
from wattline.llm.packing import pack_documents
from wattline.llm.simhash_dedup import drop_near_duplicates
from wattline.llm.toxicity import drop_toxic, toxicity_chain
from wattline.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, toxicity_chain(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents after all stages: one row per piece of a packed sequence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
