"""Benchmark passages in training documents, found with a positional inverted index.

The index is a written table.  Each row covers some million words of whole
documents: the sorted hashes of its distinct words and, word by word, their
positions.  A query phrase starts from the positions of its rarest word; these,
shifted by the word's place in the phrase, are intersected with the lists of
the next rarer words until all words agree.  Proximity matches only ask that
a stretch of some consecutive words holds all words of the phrase, in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import BY_MARKS, WordHashes, documents, numbered, saved, without_rows, word_blocks

WINDOW_WORDS = 10
NEAR_WORDS = 20
SEGMENT_WORDS = 2_000_000
QUERY_BYTES = 1 << 20

INDEX = ("doc_id array<long>, first array<long>, n_words array<long>, "
         "terms binary, counts binary, positions binary")
MATCHES = "doc_id array<long>, n_words array<long>, n_hit array<long>, items array<array<string>>, near array<array<string>>"


def _segment(doc_ids: list, hashes: list[np.ndarray], gap: int) -> pa.RecordBatch:
    sizes = np.array([len(h) for h in hashes], np.int64)
    first = np.cumsum(sizes + gap) - sizes - gap
    words = np.concatenate([np.zeros(0, np.uint64), *hashes])
    order = np.argsort(words, kind="stable")
    ranked = words[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)])
    terms, counts = ranked[heads], np.diff(np.append(heads, len(ranked)))
    places = (np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(len(words)))[order]
    columns = [pa.array([doc_ids], pa.list_(pa.int64())), *(pa.array([x.tolist()], pa.list_(pa.int64())) for x in (first, sizes)),
               *(pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.uint32), places.astype(np.uint32)))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "n_words", "terms", "counts", "positions"])


def positional_index(docs: DataFrame, gap: int = NEAR_WORDS + WINDOW_WORDS, words: int = SEGMENT_WORDS) -> DataFrame:
    """Rows of postings for whole documents; between documents, `gap` positions stay free."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, hashes, held = WordHashes(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["data"].to_pylist()):
                parts = [np.fromiter(map(known.__getitem__, block), np.uint64, len(block))
                         for block in word_blocks(text, BY_MARKS)]
                ids.append(doc_id)
                hashes.append(np.concatenate([np.zeros(0, np.uint64), *parts]))
                held += len(hashes[-1])
                if held >= words:
                    yield _segment(ids, hashes, gap)
                    ids, hashes, held = [], [], 0
        if ids:
            yield _segment(ids, hashes, gap)

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    return plain.mapInArrow(build, INDEX)


class Phrases:
    """Query windows of one length: their word hashes and the item each belongs to."""

    def __init__(self, words: np.ndarray, items: np.ndarray):
        self.words, self.items = words, items


def query_phrases(items: list[tuple[str, bytes | None]], window: int = WINDOW_WORDS) -> list[Phrases]:
    """All windows of `window` consecutive words; a shorter item is one window, one without words none."""
    known, by_length = WordHashes(), {}
    for item_id, text in items:
        words = [w for block in word_blocks(text, BY_MARKS) for w in block]
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            part = tuple(known[w] for w in words[start:start + window])
            by_length.setdefault(len(part), set()).add((part, item_id))
    return [Phrases(np.array([p for p, _ in found], np.uint64), np.array([i for _, i in found], object))
            for found in by_length.values()]


class Postings:
    """The lists of one index row."""

    def __init__(self, terms: bytes, counts: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(positions, np.uint32).astype(np.int64)
        # Word number and position in one ascending key, for lookups in any word's list.
        self.keys = np.repeat(np.arange(len(self.terms), dtype=np.int64) << 32, self.counts) | self.positions

    def candidates(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For phrases whose words all occur: phrase, words by rarity, their offsets, positions of the rarest."""
        number = np.minimum(np.searchsorted(self.terms, phrases.words), max(len(self.terms) - 1, 0))
        there = np.flatnonzero((self.terms[number] == phrases.words).all(1)) if len(self.terms) else np.zeros(0, np.int64)
        number = number[there]
        offsets = np.argsort(self.counts[number] if len(there) else number, axis=1, kind="stable")
        ranked = np.take_along_axis(number, offsets, 1)
        n = self.counts[ranked[:, 0]] if len(there) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(len(there)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = self.positions[self.starts[ranked[row, 0]] + within] if len(row) else np.zeros(0, np.int64)
        return there[row], ranked[row], offsets[row], at

    def holds(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the word's list has a position from low to high."""
        low = term << 32 | np.maximum(low, 0)
        found = np.searchsorted(self.keys, low)
        return (found < len(self.keys)) & (self.keys[np.minimum(found, len(self.keys) - 1)] <= (term << 32 | np.maximum(high, 0))) & (high >= 0)

    def phrases_at(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every exact match."""
        phrase, ranked, offsets, at = self.candidates(phrases)
        for k in range(1, ranked.shape[1]):
            shifted = at - offsets[:, 0] + offsets[:, k]
            alive = self.holds(ranked[:, k], shifted, shifted)
            phrase, ranked, offsets, at = phrase[alive], ranked[alive], offsets[alive], at[alive]
        return phrase, at - offsets[:, 0]

    def phrases_near(self, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position of its rarest word) where `reach` consecutive words hold all its words."""
        phrase, ranked, _, at = self.candidates(phrases)
        for k in range(1, ranked.shape[1]):
            alive = self.holds(ranked[:, k], at - reach + 1, at + reach - 1)
            phrase, ranked, at = phrase[alive], ranked[alive], at[alive]
        near = np.zeros(len(at), bool)
        for back in range(reach):
            near |= np.all([self.holds(ranked[:, k], at - back, at - back + reach - 1)
                            for k in range(ranked.shape[1])], axis=0)
        return phrase[near], at[near]


def _search(row: dict, phrases: list[Phrases], reach: int) -> dict:
    """Adds the matches of one block of items to a row of the index."""
    postings = Postings(row["terms"], row["counts"], row["positions"])
    first, sizes = np.array(row["first"]), np.array(row["n_words"])
    edges = np.zeros(int(first[-1] + sizes[-1]) + 1 if len(first) else 1, np.int64)
    exact, near = [set(x) for x in row["items"]], [set(x) for x in row["near"]]
    for group in phrases:
        phrase, start = postings.phrases_at(group)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + group.words.shape[1], -1)
        for found, (which, at) in ((exact, (phrase, start)), (near, postings.phrases_near(group, reach))):
            owner = np.searchsorted(first, at, "right") - 1
            for doc, item in set(zip(owner.tolist(), group.items[which].tolist())):
                if item is not None:
                    found[doc].add(item)
    hit = np.cumsum(edges)[:-1] > 0
    if row["hit"]:
        hit |= np.unpackbits(np.frombuffer(row["hit"], np.uint8), count=len(hit)).astype(bool)
    return row | {"hit": np.packbits(hit).tobytes(), "items": [sorted(x) for x in exact], "near": [sorted(x) for x in near]}


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, reach: int = NEAR_WORDS,
                  query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Per document: n_words, n_hit (words inside a match), items and near (ids of matching items, as text).

    `index` comes from positional_index, with a gap of at least `reach` and
    `window`.  Items are sent to the tasks in blocks of about `query_bytes`;
    every block is held against the whole index in the same pass.  An item
    without an id marks words but is not named.
    """
    context = items.sparkSession.sparkContext
    blocks, block, held = [], [], 0
    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item_id, text in texts.toLocalIterator():
        block.append((item_id, bytes(text or b"")))
        held += len(text or b"")
        if held >= query_bytes:
            blocks.append(context.broadcast(block))
            block, held = [], 0
    blocks.append(context.broadcast(block))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, phrases = -1, []
        for batch in batches:
            for row in batch.to_pylist():
                none = [[] for _ in row["doc_id"]]
                row |= {"hit": None, "items": none, "near": none}
                for number, items_sent in enumerate(blocks):
                    if number != ready:  # a single block is prepared once
                        ready, phrases = number, query_phrases(items_sent.value, window)
                    row = _search(row, phrases, reach)
                hit = np.unpackbits(np.frombuffer(row["hit"], np.uint8)).astype(np.int64)
                total = np.concatenate([[0], np.cumsum(hit)])
                first, sizes = np.array(row["first"], np.int64), np.array(row["n_words"], np.int64)
                row["n_hit"] = (total[first + sizes] - total[first]).tolist()
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in schema.names}], schema)

    ids, texts_of = pa.list_(pa.int64()), pa.list_(pa.list_(pa.string()))
    schema = pa.schema({"doc_id": ids, "n_words": ids, "n_hit": ids, "items": texts_of, "near": texts_of})
    found = index.mapInArrow(search, MATCHES)
    return found.select(F.inline(F.arrays_zip(*schema.names)))


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark matches of every document; a null text has no words."""
    return find_passages(saved(positional_index(docs)), items)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage, with all columns."""
    rows, number = numbered(docs)
    found = contaminated_words(rows.select(F.col(number).alias("doc_id"), "text"), items)
    return without_rows(rows, number, found.filter("n_hit > 0").select("doc_id"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the benchmark items whose passages it repeats."""
    found = contaminated_words(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near_items"))
