"""Compact arrays that blocks of documents exchange with the partitions of a shared table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import scratch_path


def squeeze(values: np.ndarray) -> bytes:
    """The values compressed; 4-byte numbers go plane by plane, as their high bytes are alike."""
    flat = np.ascontiguousarray(values).view(np.uint8)
    return zstandard.compress((flat.reshape(-1, 4).T if values.itemsize == 4 else flat).tobytes(), 3)


def expand(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return (np.ascontiguousarray(flat.reshape(4, -1).T).ravel() if np.dtype(kind).itemsize == 4 else flat).view(kind)


def owner(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def slices(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """(part, indices in order) for each part that has any."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    return ((k, order[ends[k]:ends[k + 1]]) for k in range(parts) if ends[k] < ends[k + 1])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one, as each may hold many megabytes."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


class StoredBlocks:
    """Blocks (block, ...) in a table bucketed by `block`, so that answers come to them and they never move."""

    def __init__(self, blocks: DataFrame, buckets: int):
        spark, name = blocks.sparkSession, f"blocks_{uuid.uuid4().hex}"
        self.buckets = min(max(buckets, 1), 100_000)  # Spark's own limit
        (blocks.write.format("parquet").option("compression", "uncompressed").option("path", scratch_path(spark, "blocks"))
         .bucketBy(self.buckets, "block").sortBy("block").saveAsTable(name))
        self.rows = spark.table(name)

    def with_answers(self, answers: DataFrame) -> DataFrame:
        """Each block with the list of all answers to it."""
        own = F.struct(*[c for c in answers.columns if c != "block"])
        mine = answers.repartition(self.buckets, "block").groupBy("block").agg(F.collect_list(own).alias("answers"))
        return self.rows.join(mine, "block", "left").withColumn("answers", F.coalesce("answers", F.array()))
