"""The best documents for each query text, by dense matrix products.

Queries are taken in blocks of bounded size.  The documents are read once per
block and stored as counts of the block's words, which is little.  Then tiles
of documents, as impacts of the words of some queries, are multiplied with how
often these queries have each word.  Impacts are whole numbers.  Products run
in float64, and each is kept below 2**53, so sums are exact and ties are true
ties.  Each task keeps its best documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.blocks import expand, squeeze
from wattline.llm.texts import BY_MARKS, documents, saved, word_blocks

BEST = 20
QUERY_BYTES = 8 << 20
TILE_DOCS, TILE_QUERIES, TILE_TERMS = 1024, 256, 4096
EXACT = 1 << 53
NO_ID = np.iinfo(np.int64).min

COUNTS = "doc_id binary, n_terms binary, sizes binary, terms binary, counts binary"


class Queries:
    """A block of query texts as word numbers and how often each text has them."""

    def __init__(self, texts: list[bytes | None]):
        self.number: dict[bytes, int] = {}
        self.terms, self.counts = [], []
        for text in texts:
            words = [self.number.setdefault(w, len(self.number)) for block in word_blocks(text, BY_MARKS) for w in block]
            terms, counts = np.unique(np.array(words, np.int64), return_counts=True)
            self.terms.append(terms)
            self.counts.append(counts)

    def tiles(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first query, words, words x queries): the vocabulary of some queries at a time, part by part."""
        for first in range(0, len(self.terms), TILE_QUERIES):
            terms, counts = self.terms[first:first + TILE_QUERIES], self.counts[first:first + TILE_QUERIES]
            query = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            words, row = np.unique(np.concatenate(terms), return_inverse=True)
            counts = np.concatenate(counts)
            for start in range(0, len(words), TILE_TERMS):
                part = words[start:start + TILE_TERMS]
                own = (row >= start) & (row < start + len(part))
                tile = np.zeros((len(part), len(terms)), np.int64)
                tile[row[own] - start, query[own]] = counts[own]
                yield first, part, tile


def word_counts(docs: DataFrame, queries, block_docs: int = 8 * TILE_DOCS) -> DataFrame:
    """Blocks of documents: their terms in all and how often they have each word of the queries."""
    def block(rows: list[tuple]) -> pa.RecordBatch:
        ids, sizes, terms, counts = zip(*rows)
        columns = [np.array(ids, np.int64), np.array(sizes, np.int64), np.array([len(t) for t in terms], np.int64),
                   np.concatenate(terms).astype(np.uint32), np.concatenate(counts).astype(np.uint32)]
        return pa.RecordBatch.from_arrays([pa.array([squeeze(c)], pa.binary()) for c in columns], ["doc_id", "n_terms", "sizes", "terms", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows = queries.value.number, []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["data"].to_pylist()):
                size, found = 0, [np.zeros(0, np.int64)]
                for words in word_blocks(text, BY_MARKS):
                    size += len(words)
                    found.append(np.fromiter((k for k in map(number.get, words) if k is not None), np.int64))
                terms, counts = np.unique(np.concatenate(found), return_counts=True)
                rows.append((NO_ID if doc_id is None else doc_id, size, terms, counts))
                if len(rows) >= block_docs:
                    yield block(rows)
                    rows = []
        if rows:
            yield block(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data")).mapInArrow(count, COUNTS)


def collection_counts(counts: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and in how many documents each word of the queries is."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, int] = {-1: 0, -2: 0}
        for batch in batches:
            for sizes, terms in zip(batch["n_terms"].to_pylist(), batch["terms"].to_pylist()):
                sizes = expand(sizes, np.int64)
                totals[-1] += int((sizes > 0).sum())
                totals[-2] += int(sizes.sum())
                for term, n in zip(*(x.tolist() for x in np.unique(expand(terms, np.uint32), return_counts=True))):
                    totals[term] = totals.get(term, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], ["term", "n"])

    sums = {r.term: r.n for r in counts.select("n_terms", "terms").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.pop(-1, 0), sums.pop(-2, 0), sums


def term_weights(docs: int, holding: dict[int, int], terms: int) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * holding.get(k, 0) + 1))) for k in range(terms)], np.int64)


class Best:
    """The best documents of each query so far: highest score, then smallest doc_id."""

    def __init__(self, most: int):
        self.most = most
        self.query = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Takes the scores (documents x queries) of a tile; only a tile's own best can stay."""
        least = np.partition(scores, -self.most, axis=0)[-self.most] if len(scores) > self.most else 0
        row, column = np.nonzero((scores >= least) & (scores > 0))
        query, doc, score = (np.concatenate(x) for x in ((self.query, column + first), (self.doc, docs[row]), (self.score, scores[row, column])))
        order = np.lexsort((doc, -score, query))
        ranked = query[order]
        place = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
        order = order[place < self.most]
        self.query, self.doc, self.score = query[order], doc[order], score[order]


def impacts(weights: np.ndarray, counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each occurrence count adds to a score, in a document of the given relative length."""
    return weights * (1_000_000_000 * counts // (1_000 * counts + 12 * length))


def product(tile: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """tile @ queries for whole numbers, in float64 products whose sums stay below 2**53."""
    scores, left = np.zeros((len(tile), queries.shape[1]), np.int64), queries
    most = max(int(EXACT // (tile.max(initial=1) * len(queries) + 1)), 1)
    while left.any():
        part = np.minimum(left, most)
        scores += (tile.astype(np.float64) @ part.astype(np.float64)).astype(np.int64)
        left = left - part
    return scores


def best_of_block(counts: DataFrame, queries, docs: int, terms: int, weights, most: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight, best = queries.value, weights.value, Best(most)
        tiles = list(asked.tiles())
        column = np.zeros(len(weight), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids, size, n = (expand(row[k], np.int64) for k in ("doc_id", "n_terms", "sizes"))
                word, count = (expand(row[k], np.uint32).astype(np.int64) for k in ("terms", "counts"))
                owner = np.repeat(np.arange(len(ids)), n)
                length = 75 + 25 * size * docs // max(terms, 1)
                impact = impacts(weight[word], count, length[owner])
                ends = np.concatenate([[0], np.cumsum(n)])
                for start in range(0, len(ids), TILE_DOCS):
                    stop = min(start + TILE_DOCS, len(ids))
                    own = slice(ends[start], ends[stop])
                    scores, now = None, None
                    for first, words, asked_tile in tiles:
                        if first != now:
                            if now is not None:
                                best.add(now, ids[start:stop], scores)
                            scores, now = np.zeros((stop - start, asked_tile.shape[1]), np.int64), first
                        column[:] = -1
                        column[words] = np.arange(len(words))
                        at = column[word[own]]
                        tile = np.zeros((stop - start, len(words)), np.int64)
                        tile[owner[own][at >= 0] - start, at[at >= 0]] = impact[own][at >= 0]
                        scores += product(tile, asked_tile)
                    if now is not None:
                        best.add(now, ids[start:stop], scores)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (best.query, best.doc, best.score)], ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query long, doc_id long, score long")


def query_blocks(items: DataFrame, size: int) -> Iterator[tuple[list, list[bytes | None]]]:
    """(ids, texts) of some queries at a time."""
    ids, texts, held = [], [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        ids.append(item_id)
        texts.append(None if text is None else bytes(text))
        held += len(text or b"") + 1_000
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def search_documents(docs: DataFrame, items: DataFrame, most: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the `most` highest-scoring documents of each item.

    Equal scores are ordered by doc_id, null first.  A text that is null or has
    no terms finds nothing and is not found.  Rows with equal ids count apart.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for ids, texts in query_blocks(items, query_bytes):
        queries = spark.sparkContext.broadcast(Queries(texts))
        counts = saved(word_counts(docs, queries))
        n_docs, n_terms, holding = collection_counts(counts)
        weights = spark.sparkContext.broadcast(term_weights(n_docs, holding, len(queries.value.number)))
        best = best_of_block(counts, queries, n_docs, n_terms, weights, most)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = F.broadcast(spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {kind}"))
        doc_id = F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id")
        found = found.unionByName(saved(ranked.join(names, "query").select("item_id", "rank", doc_id, "score")))
        queries.destroy()
        weights.destroy()
    return found


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's best documents for each benchmark item."""
    return search_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
