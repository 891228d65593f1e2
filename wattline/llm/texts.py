"""Helpers shared by the corpus operators: words of long texts, whole groups, lineage cuts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import checkpoint_root, scratch_path

WHITE = bytes([0x20, *range(0x09, 0x0E)])

# Every byte that is neither a digit, a letter nor part of a non-ASCII character.
MARKS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def folding(separators: bytes) -> bytes:
    """A table for bytes.translate: A-Z to a-z and every separator to a space."""
    return bytes(0x20 if b in separators else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


BY_SPACE, BY_MARKS = folding(WHITE), folding(MARKS)


def word_blocks(text: bytes | None, table: bytes = BY_SPACE, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in lists, so that a very long text never becomes one list."""
    data = (text or b"").translate(table)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + size)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


class WordHashes(dict):
    """XXH64 of each word, remembered for up to `room` words."""

    def __init__(self, room: int = 1_000_000):
        super().__init__()
        self.room = room

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of at least `rows` rows (but the last) that never cut a group of equal keys.

    The batches must come sorted by the keys.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        last = [table[k][-1] for k in keys]
        cut = count
        while cut and all(table[k][cut - 1] == v for k, v in zip(keys, last)):
            cut -= 1
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).to_batches(), count - cut
    if count:
        yield pa.Table.from_batches(held)


def saved(frame: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def write_once(frame: DataFrame, name: str) -> DataFrame:
    """The rows as a table of their own, whose size Spark knows when it plans a join."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a number for each row, and the name of its column, which no other column has."""
    name = "row"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return write_once(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def without_rows(docs: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """Numbered documents without the rows whose numbers are the only column of `dropped`."""
    return docs.join(write_once(dropped.toDF(number), "dropped"), number, "left_anti").drop(number)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
