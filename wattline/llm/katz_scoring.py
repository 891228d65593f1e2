"""Log-probabilities of documents under a Katz backoff model of word pairs.

Documents are encoded once into blocks of some million words.  Counts are kept
in a table partitioned by word hash: each block sends its distinct words, and
later its distinct pairs, to the partitions that own them, and gets back their
totals over the training documents.  Few bytes move: a block asks for each pair
once, the first answers number all words so that a pair is two small numbers,
and the blocks themselves stay where they are.

A pair seen in training has its Good-Turing discounted frequency; any other
pair backs off to the word alone, weighted so that the probabilities after each
history add up to exactly 1.  Words unseen in training share the mass that
discounting frees, as one unknown word.  Histories that hold more than a
thousandth of all words are spread over all partitions by the next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.blocks import StoredBlocks, expand, owner, single_rows, slices, squeeze
from wattline.llm.texts import WordHashes, documents, saved, word_blocks

BLOCK_WORDS = 2_000_000
BLOCKS_PER_PART = 2
REMEMBERED = 250_000  # word hashes; more would save little time and cost each worker much memory
DISCOUNTED = 5  # counts up to this are discounted
FREQUENT = 1_000
# No word has a space, so these hashes stand for no word.
START, END = (xxhash.xxh64_intdigest(mark) for mark in (b" start", b" end"))

BLOCK = "doc_id array<long>, held_out array<boolean>, sizes array<long>, vocabulary binary, words binary"
FREQUENT_WORDS = "frequent array<struct<word: long, sums: array<double>>>"
WORD_REQUEST = "part int, block long, words binary, counts binary"
WORD_ANSWER = f"part int, block long, totals binary, steps binary, stats array<long>, {FREQUENT_WORDS}"
PAIR_REQUEST = "part int, block long, heads binary, fans binary, seconds binary, counts binary, lower binary"
PAIR_ANSWER = f"part int, block long, totals binary, having binary, mass binary, stats array<long>, {FREQUENT_WORDS}"


def encode_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of whole documents for rows (doc_id, text, held_out): a sorted vocabulary and word numbers."""
    def block(ids: list, held: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        vocabulary, words = np.unique(np.concatenate(texts), return_inverse=True)
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
                   pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                   pa.array([squeeze(vocabulary)], pa.binary()), pa.array([squeeze(words.astype(np.uint32))], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "sizes", "vocabulary", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, held, texts, size = WordHashes(REMEMBERED), [], [], [], 0
        for batch in batches:
            for doc_id, out, text in zip(*(batch[k].to_pylist() for k in ("doc_id", "held_out", "data"))):
                parts = [np.fromiter(map(known.__getitem__, b), np.uint64, len(b)) for b in word_blocks(text)]
                texts.append(np.concatenate([np.array([START], np.uint64), *parts, np.array([END], np.uint64)]))
                ids.append(doc_id)
                held.append(bool(out))
                size += len(texts[-1])
                if size >= block_words:
                    yield block(ids, held, texts)
                    ids, held, texts, size = [], [], [], 0
        if ids:
            yield block(ids, held, texts)

    plain = docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("binary").alias("data"))
    return plain.mapInArrow(encode, BLOCK).withColumn("block", F.monotonically_increasing_id())


class Block:
    """One encoded block."""

    def __init__(self, row: dict):
        self.vocabulary, self.words = expand(row["vocabulary"], np.uint64), expand(row["words"], np.uint32)
        self.sizes = np.array(row["sizes"], np.int64)
        self.taught = np.repeat(~np.array(row["held_out"], bool), self.sizes)
        self.start = np.searchsorted(self.vocabulary, np.uint64(START))

    def number(self, answers: list[dict], parts: int) -> None:
        """Takes the common number (`ids`) and training count (`known`) of each word, and orders the words by number."""
        by_part = {a["part"]: a for a in answers if a["steps"]}
        ids, known = (np.zeros(len(self.vocabulary), np.int64) for _ in range(2))
        for k, own in slices(owner(self.vocabulary, parts), parts):
            ids[own] = np.cumsum(expand(by_part[k]["steps"], np.uint32).astype(np.int64)) * parts + k
            known[own] = expand(by_part[k]["totals"], np.uint32)
        order = np.argsort(ids)
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        self.ids, self.known, self.words, self.start = ids[order], known[order], place[self.words], place[self.start]

    def pair_up(self, frequent: np.ndarray, parts: int) -> None:
        """Finds the distinct word pairs, in order of their numbers, and the part that owns each."""
        self.place = np.flatnonzero(self.words[1:] != self.start) + 1
        size = len(self.ids)
        pairs, which = np.unique(self.words[self.place - 1].astype(np.int64) * size + self.words[self.place], return_inverse=True)
        self.which = which.astype(np.uint32)
        self.first, self.second = pairs // size, pairs % size
        spread = np.isin(self.ids, frequent)[self.first]
        self.part = self.ids[np.where(spread, self.second, self.first)] % parts


class Discounts:
    """Good-Turing factors for the counts 1 to DISCOUNTED, from how many items have each count."""

    def __init__(self, having: list[int]):
        self.factors = np.ones(DISCOUNTED + 2)
        n = [0, *having]
        for r in range(1, DISCOUNTED + 1):
            beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
            wanted = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
            factor = (wanted - beyond) / (1 - beyond) if beyond < 1 else 0.0
            # Small corpora can lack the counts for a sound estimate; half a count goes instead.
            self.factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r

    def mass(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


class WordModel:
    """Probabilities of single words; the rest of the mass is that of the unknown word."""

    def __init__(self, having: list[int], tokens: int, types: int):
        self.tokens, self.types, self.discounts = tokens, types, Discounts(having)
        freed = sum(n * (r - self.discounts.mass(np.array([r]))[0]) for r, n in enumerate(having[:DISCOUNTED], 1))
        self.total = tokens if freed else tokens + 1  # without discounts, one more word is set aside
        self.unknown = (freed or 1) / self.total

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts.mass(counts) / self.total, self.unknown)


def _stats(counts: np.ndarray) -> list[int]:
    """How many items there are, and how many have each low count."""
    having = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
    return [int((counts > 0).sum()), *map(int, having)]


def _answer(requests: pa.Table, stats: list[int], frequent: list[dict], columns: dict[str, list[bytes]]) -> pa.Table:
    """One row per request; what holds for the whole part stands in the first."""
    others = [None] * (requests.num_rows - 1)
    kind = pa.list_(pa.struct({"word": pa.int64(), "sums": pa.list_(pa.float64())}))
    return pa.table({"part": requests["part"], "block": requests["block"], **{k: pa.array(v, pa.binary()) for k, v in columns.items()},
                     "stats": pa.array([stats, *others], pa.list_(pa.int64())), "frequent": pa.array([frequent, *others], kind)})


def _count_words(requests: pa.Table, parts: int, least: float) -> pa.Table:
    """Adds up the training counts of a part's words and numbers the words."""
    asked = [expand(x, np.uint64) for x in requests["words"].to_pylist()]
    counts = np.concatenate([expand(x, np.uint32) for x in requests["counts"].to_pylist()])
    words, which = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(which, counts).astype(np.int64)
    ends = np.cumsum([len(x) for x in asked])[:-1]
    frequent = [{"word": int(k) * parts + requests["part"][0].as_py(), "sums": None} for k in np.flatnonzero(total >= least)]
    # Words come in order, so their numbers ascend and the steps between them are small.
    steps = [squeeze(np.diff(x, prepend=0).astype(np.uint32)) for x in np.split(which, ends)]
    return _answer(requests, _stats(total[words != np.uint64(START)]), frequent,
                   {"totals": [squeeze(x.astype(np.uint32)) for x in np.split(total[which], ends)], "steps": steps})


def _count_pairs(requests: pa.Table, words: WordModel, frequent: np.ndarray) -> pa.Table:
    """Adds up the training counts of a part's pairs, and for each first word what follows it."""
    heads, fans, seconds, counts, lower = ([expand(x, np.uint32) for x in requests[k].to_pylist()]
                                           for k in ("heads", "fans", "seconds", "counts", "lower"))
    heads = [np.cumsum(x, dtype=np.int64) for x in heads]
    firsts = np.concatenate([np.repeat(h, n) for h, n in zip(heads, fans)])
    ends = np.cumsum([len(x) for x in seconds])[:-1]
    pairs, at, which = np.unique(firsts << 32 | np.concatenate(seconds), return_index=True, return_inverse=True)
    total = np.bincount(which, np.concatenate(counts)).astype(np.int64)
    lower = np.concatenate(lower).astype(np.int64)[at]
    known, head = np.unique(pairs >> 32, return_inverse=True)
    having = np.stack([np.bincount(head, total == r, len(known)) for r in range(1, DISCOUNTED + 1)], 1)
    mass = np.bincount(head, np.where(total > 0, words.probability(lower), 0), len(known))
    spread = [{"word": int(known[k]), "sums": [*having[k], mass[k]]} for k in np.flatnonzero(np.isin(known, frequent))]
    own = [np.searchsorted(known, x) for x in heads]
    return _answer(requests, _stats(total), spread, {
        "totals": [squeeze(x.astype(np.uint32)) for x in np.split(total[which], ends)],
        "having": [squeeze(having[x].astype(np.uint32).T) for x in own], "mass": [squeeze(mass[x]) for x in own]})


def _word_requests(row: dict, parts: int) -> Iterator[dict]:
    block = Block(row)
    counts = np.bincount(block.words, block.taught, len(block.vocabulary)).astype(np.uint32)
    for k, own in slices(owner(block.vocabulary, parts), parts):
        yield {"part": k, "block": row["block"], "words": squeeze(block.vocabulary[own]), "counts": squeeze(counts[own])}


def _heads(first: np.ndarray) -> np.ndarray:
    """Where a new first word begins."""
    return np.flatnonzero(np.append(True, first[1:] != first[:-1])[:len(first)])


def _pair_requests(row: dict, parts: int, frequent: np.ndarray) -> Iterator[dict]:
    block = Block(row)
    block.number(row["answers"], parts)
    block.pair_up(frequent, parts)
    counts = np.bincount(block.which, block.taught[block.place], len(block.first))
    for k, own in slices(block.part, parts):
        first, second = block.first[own], block.second[own]
        heads = _heads(first)
        columns = {"heads": np.diff(block.ids[first[heads]], prepend=0), "fans": np.diff(np.append(heads, len(first))),
                   "seconds": block.ids[second], "counts": counts[own], "lower": block.known[second]}
        yield {"part": k, "block": row["block"]} | {name: squeeze(x.astype(np.uint32)) for name, x in columns.items()}


def _score(row: dict, parts: int, frequent: dict[int, list[float]], words: WordModel, pairs: Discounts) -> pa.Table:
    block = Block(row)
    block.number(row["answers"], parts)
    block.pair_up(np.array(list(frequent), np.int64), parts)
    single = block.known
    answers = {a["part"]: a for a in row["answers"] if a["mass"]}
    both = np.zeros(len(block.first), np.int64)
    after = np.zeros((len(block.ids), DISCOUNTED + 1))
    for k, own in slices(block.part, parts):
        both[own] = expand(answers[k]["totals"], np.uint32)
        first = block.first[own]
        heads = first[_heads(first)]
        after[heads, :-1] = expand(answers[k]["having"], np.uint32).reshape(DISCOUNTED, -1).T
        after[heads, -1] = expand(answers[k]["mass"], np.float64)
    for word, sums in frequent.items():
        at = np.searchsorted(block.ids, word)
        if at < len(block.ids) and block.ids[at] == word:
            after[at] = sums
    # What discounting frees after each history; without any, one more word is set aside.
    steps = np.arange(1, DISCOUNTED + 1)
    freed = after[:, :-1] @ (steps - pairs.mass(steps))
    total = np.where(freed > 0, single, single + 1)
    weight = np.where(single > 0, np.where(freed > 0, freed, 1) / total / (1 - after[:, -1]), 1)
    lower = words.probability(single)
    chance = np.where(both > 0, pairs.mass(both) / total[block.first], weight[block.first] * lower[block.second])
    scored, starts = block.words[block.place], np.cumsum(block.sizes - 1) - block.sizes + 1
    base = np.log10((single + 1) / (words.tokens + words.types + 1))
    # One number per token is held at a time; each document has at least its end.
    per_doc = [np.add.reduceat(values[at], starts) for values, at in (
        ((single > 0).astype(np.int64), scored), (base, scored), (np.log10(chance), block.which))]
    return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), "held_out": row["held_out"], "n_tokens": block.sizes - 1,
                     "n_known": per_doc[0], "train_tokens": np.full(len(block.sizes), words.tokens),
                     "base_score": per_doc[1], "score": per_doc[2]})


def _asking(ask, schema: str):
    """A function for mapInArrow that yields the requests of each block."""
    names = [column.split() for column in schema.split(", ")]
    kinds = pa.schema({name: {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind] for name, kind in names})

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            yield pa.RecordBatch.from_pylist(list(ask(row)), kinds)

    return requests


def score_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Scores of documents (doc_id, text, held_out) by a model of those that are not held out.

    A null or empty text is just its end.  Without training documents every
    word is the unknown word.
    """
    encoded = encode_blocks(docs, block_words)
    blocks = StoredBlocks(encoded, 2 * encoded.rdd.getNumPartitions())
    train = F.aggregate(F.zip_with("sizes", "held_out", lambda n, out: F.when(out, 0).otherwise(n - 1)), F.lit(0).cast("long"), lambda a, b: a + b)
    size = blocks.rows.agg(F.count("*").alias("blocks"), F.coalesce(F.sum(train), F.lit(0)).alias("tokens")).first()
    parts, tokens = size["blocks"] // BLOCKS_PER_PART + 1, size["tokens"]
    least = max(tokens / FREQUENT, 1)

    def summed(answers: DataFrame) -> tuple[int, list[int]]:
        found = answers.select(F.posexplode("stats")).groupBy("pos").agg(F.sum("col")).collect()
        sums = dict(map(tuple, found))
        return sums.get(0, 0), [sums.get(k, 0) for k in range(1, DISCOUNTED + 2)]

    def answered(requests: DataFrame, answer, schema: str) -> DataFrame:
        return saved(requests.repartition(parts, "part").groupBy("part").applyInArrow(answer, schema))

    asked = blocks.rows.mapInArrow(_asking(lambda row: _word_requests(row, parts), WORD_REQUEST), WORD_REQUEST)
    singles = answered(asked, lambda t: _count_words(t, parts, least), WORD_ANSWER)
    types, having = summed(singles)
    words = WordModel(having, tokens, types)
    often = [r.word for r in singles.select(F.inline("frequent")).select("word").collect()]
    often_ids = np.array(often, np.int64)
    numbers = singles.select("part", "block", "totals", "steps")
    asked = blocks.with_answers(numbers).mapInArrow(_asking(lambda row: _pair_requests(row, parts, often_ids), PAIR_REQUEST), PAIR_REQUEST)
    doubles = answered(asked, lambda t: _count_pairs(t, words, often_ids), PAIR_ANSWER)
    pairs = Discounts(summed(doubles)[1])
    each = [F.sum(F.col("sums")[k]).alias(str(k)) for k in range(DISCOUNTED + 1)]
    sums = doubles.select(F.inline("frequent")).groupBy("word").agg(*each).collect()
    frequent = {word: [0.0] * (DISCOUNTED + 1) for word in often} | {r[0]: list(r[1:]) for r in sums}
    answers = numbers.unionByName(doubles.select("part", "block", "totals", "having", "mass"), allowMissingColumns=True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            yield from _score(row, parts, frequent, words, pairs).to_batches()

    return blocks.with_answers(answers).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder, scored by a model that has not seen one in seven of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(documents(spark, folder).select("doc_id", "text", held_out.alias("held_out")))
