"""Exact deduplication that takes frequent texts out before the shuffle.

Texts are equal when they are identical without ASCII white space.  A
Misra-Gries summary of each partition finds the digests that may be frequent.
Their exact counts and the row that stays are verified, and this short list is
broadcast, so that copies of frequent texts never meet in one task.  All other
digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import WHITE, documents, numbered, saved, without_rows

COUNTERS = 1_000


def text_digests(docs: DataFrame, number: str | None = None) -> DataFrame:
    """(row, doc_id, n_chars, digest) of every document; a null text counts as empty.

    `number` names a column with the numbers of the rows; without one they are made up.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(t.translate(None, WHITE)).hexdigest() for t in batch["data"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["n_chars"], pa.array(found, pa.string())],
                                             ["row", "doc_id", "n_chars", "digest"])

    text = F.coalesce("text", F.lit(""))
    row = F.col(number) if number else F.monotonically_increasing_id()
    plain = docs.select(row.alias("row"), F.col("doc_id").cast("long"), F.length(text).alias("n_chars"), text.cast("binary").alias("data"))
    return plain.mapInArrow(digest, "row long, doc_id long, n_chars int, digest string")


def misra_gries(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Counts of at most `counters` values; each is short by at most rows / (counters + 1)."""
    counts: Counter = Counter()
    for batch in batches:
        counts.update(batch[0].to_pylist())
        if len(counts) > counters:
            cut = sorted(counts.values(), reverse=True)[counters]
            counts = Counter({value: n - cut for value, n in counts.items() if n > cut})
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                     ["digest", "least"])


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that may hold over 2 / (counters + 1) of the rows: at most counters + 1 of them."""
    total = digests.count()
    summaries = digests.select("digest").mapInArrow(lambda rows: misra_gries(rows, counters),
                                                    "digest string, least long")
    return (summaries.groupBy("digest").agg(F.sum("least").alias("least"))
            .filter(F.col("least") * (counters + 1) >= total).select("digest"))


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: which row of its equal texts stays.

    The row with the most characters stays, then the smallest doc_id (null
    first), then one of the identical rows.  An empty table gives no rows.
    """
    return _judged(saved(text_digests(docs)), counters).drop("row")


def _judged(digests: DataFrame, counters: int) -> DataFrame:
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "row")).alias("best")
    stats = [F.count("*").alias("group_size"), best]
    frequent = F.broadcast(saved(frequent_digests(digests, counters)))
    winners = F.broadcast(saved(digests.join(frequent, "digest").groupBy("digest").agg(*stats)))
    others = digests.join(frequent, "digest", "left_anti")
    rows = digests.join(winners, "digest").unionByName(others.join(others.groupBy("digest").agg(*stats), "digest"))
    return rows.select("row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    rows, number = numbered(docs)
    verdicts = _judged(saved(text_digests(rows, number)), counters)
    return without_rows(rows, number, verdicts.filter("not kept").select("row"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the copy that stays in its place."""
    return exact_duplicates(documents(spark, folder))
