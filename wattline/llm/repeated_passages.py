"""Passages that documents repeat from earlier ones, found with suffix arrays.

A byte is removed if a string of 50 bytes that covers it also starts in a
document with a smaller doc_id.  Every such string has an anchor: its 20-byte
part with the smallest hash.  Equal strings have equal anchors, so only the
surroundings of anchors that several documents share are compared, in the
partition that owns the anchor.  There the different surroundings of an anchor
are joined and sorted as suffixes; equal strings stand side by side.  Equal
strings also agree in the anchor and half of the other bytes on one side of it,
so a surrounding that agrees with no other there is left out of the sort.

A very frequent anchor can have a new surrounding in each document.  Its strings
are compared one by one instead, each in the partition that its own hash names,
so that no partition has to hold all surroundings of an anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.blocks import StoredBlocks, expand, owner, single_rows, slices, spread, squeeze
from wattline.llm.suffix_array import suffix_array
from wattline.llm.texts import documents, saved

SPAN = 50
ANCHOR = 20
BESIDE = (SPAN - ANCHOR + 1) // 2  # every string has so many bytes left or right of its anchor
BLOCK_BYTES = 4 << 20
BLOCKS_PER_PART = 2
SORTED_BYTES = 1 << 15  # sorted at a time; many small texts in cache sort faster than one long text
FREQUENT = 5_000  # places of an anchor, from which on its strings are compared one by one
STEP = 1 << 15  # positions hashed at a time, so that the numbers stay in the processor's cache
NO_ID = np.iinfo(np.int64).min

BLOCK = "doc_id array<long>, sizes array<long>, text binary"
REQUEST = "part int, block long, anchors binary, several binary, counts binary, lengths binary, texts binary, places binary, owners binary"
ANSWER = "part int, block long, found binary"
SPANS = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept_sha256 string"


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Whole texts joined to blocks of some million bytes."""
    def join(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                   pa.array([squeeze(np.frombuffer(b"".join(texts), np.uint8))], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "sizes", "text"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["data"].to_pylist()):
                ids.append(doc_id)
                texts.append(text or b"")
                size += len(texts[-1])
                if size >= block_bytes:
                    yield join(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield join(ids, texts)

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    return plain.mapInArrow(collect, BLOCK).withColumn("block", F.monotonically_increasing_id())


def part_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from each position."""
    hashes, wide = text.astype(np.uint64) + np.uint64(1), 1
    while wide < length and len(hashes):
        step = min(wide, length - wide)
        hashes, wide = _mixed(hashes[:-step]) + hashes[step:], wide + step
    return _mixed(hashes)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def anchor_owner(anchors: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each anchor; as the smallest of many hashes they are all low, so they are mixed anew."""
    return owner(_mixed(anchors), parts)


def string_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string from each position: its place in the text and its hash.

    It is the part with the smallest hash (without the last bits), then the first.
    """
    size = max(len(text) - SPAN + 1, 0)
    places, found = np.empty(size, np.int64), np.empty(size, np.uint64)
    low = np.uint64(2 * STEP - 1)
    for start in range(0, size, STEP):
        hashes = part_hashes(text[start:start + STEP + SPAN - 1], ANCHOR)
        least, wide = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
        while wide < SPAN - ANCHOR + 1:
            step = min(wide, SPAN - ANCHOR + 1 - wide)
            least, wide = np.minimum(least[:-step], least[step:]), wide + step
        at = (least & low).astype(np.int64)
        places[start:start + STEP], found[start:start + STEP] = at + start, hashes[at]
    return places, found


FACTORS = np.cumprod(np.full(STEP + 2 * SPAN, 0x9E3779B97F4A7C15, np.uint64))
INVERSE = np.cumprod(np.full(STEP + 2 * SPAN, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))


def range_hashes(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; starts ascend, and no range is longer than 2 * SPAN."""
    hashes = np.empty(len(start), np.uint64)
    edges = np.searchsorted(start, np.arange(0, len(text) + STEP, STEP))
    for low, first, last in zip(range(0, len(text), STEP), edges.tolist(), edges[1:].tolist()):
        part = text[low:low + STEP + 2 * SPAN].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * FACTORS[:len(part)])])
        own = slice(first, last)
        hashes[own] = (sums[stop[own] - low] - sums[start[own] - low]) * INVERSE[start[own] - low]
    return _mixed(hashes + (stop - start).astype(np.uint64))


class Surroundings:
    """Ranges of a text around an anchor each; equal ones form a class, which knows its smallest doc_id.

    Two ranges are equal if their bytes (by hash) and the anchor's place in them are.
    """

    def __init__(self, text: np.ndarray, start: np.ndarray, stop: np.ndarray, place: np.ndarray, anchor: np.ndarray, owner: np.ndarray):
        self.text, self.start, self.stop, self.place, self.anchor, self.owner = text, start, stop, place, anchor, owner
        key = _mixed(range_hashes(text, start, stop) + place.astype(np.uint64))
        _, self.first, self.which = np.unique(key, return_index=True, return_inverse=True)
        self.least = np.full(len(self.first), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.which, owner)
        self.strings = (stop - start)[self.first] - SPAN + 1  # how many strings each class has
        self.offset = np.cumsum(self.strings) - self.strings

    def of_all(self, by_string: np.ndarray) -> np.ndarray:
        """Values of the classes' strings for every range, one range after the other."""
        return by_string[spread(self.offset[self.which], self.strings[self.which])]


class Runs:
    """Strings of a block in runs of consecutive starts with one anchor."""

    def __init__(self, row: dict):
        self.text = expand(row["text"], np.uint8)
        self.sizes = np.array(row["sizes"], np.int64)
        self.ids = np.array([NO_ID if i is None else i for i in row["doc_id"]], np.int64)
        stops = np.repeat(np.cumsum(self.sizes), self.sizes)
        starts = np.flatnonzero(np.arange(len(self.text)) + SPAN <= stops)
        places, hashes = string_anchors(self.text)
        at = places[starts]
        heads = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(starts)])
        self.start = starts[heads]
        self.stop = starts[np.append(heads[1:], len(starts))[:len(heads)] - 1] + SPAN
        self.anchor = hashes[self.start]
        self.place = at[heads] - self.start
        self.owner = self.ids[np.repeat(np.arange(len(self.sizes)), self.sizes)[self.start]]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors, whether several documents of the block have them, and in how many places."""
        found, which, counts = np.unique(self.anchor, return_inverse=True, return_counts=True)
        low, high = np.full(len(found), np.iinfo(np.int64).max), np.full(len(found), NO_ID)
        np.minimum.at(low, which, self.owner)
        np.maximum.at(high, which, self.owner)
        return found, low < high, counts.astype(np.int32)

    def shared(self, answers: list[dict], parts: int) -> Surroundings:
        """The surroundings of anchors that several documents have; those of a frequent anchor string by string.

        Each string of a frequent anchor has its own hash as its anchor.
        """
        found, which = np.unique(self.anchor, return_inverse=True)
        kind = np.zeros(len(found), np.uint8)
        by_part = {a["part"]: a["found"] for a in answers if a["step"] == 1}
        for k, own in slices(anchor_owner(found, parts), parts):
            kind[own] = expand(by_part[k], np.uint8)
        kind = kind[which]
        sizes = np.where(kind == 1, 1, np.where(kind == 2, self.stop - self.start - SPAN + 1, 0))
        run, single = np.repeat(np.arange(len(sizes)), sizes), np.repeat(kind == 2, sizes)
        start = spread(self.start, sizes)
        stop = np.where(single, start + SPAN, self.stop[run])
        anchor = self.anchor[run]
        anchor[single] = range_hashes(self.text, start[single], stop[single])
        return Surroundings(self.text, start, stop, self.place[run] - start + self.start[run], anchor, self.owner[run])


def _ask(row: dict, parts: int, answers: list[dict] | None) -> Iterator[dict]:
    runs, none = Runs(row), squeeze(np.zeros(0, np.uint8))
    if answers is None:
        anchors, several, counts = runs.anchors()
        for k, own in slices(anchor_owner(anchors, parts), parts):
            yield {"part": k, "block": row["block"], "anchors": squeeze(anchors[own]), "several": squeeze(several[own]), "counts": squeeze(counts[own]),
                   "lengths": none, "texts": none, "places": none, "owners": none}
        return
    asked = runs.shared(answers, parts)
    for k, own in slices(anchor_owner(asked.anchor[asked.first], parts), parts):
        first = asked.first[own]
        start, size = asked.start[first], (asked.stop - asked.start)[first]
        yield {"part": k, "block": row["block"], "anchors": squeeze(asked.anchor[first]), "several": none, "counts": none,
               "owners": squeeze(asked.least[own]), "places": squeeze(asked.place[first].astype(np.uint8)),
               "lengths": squeeze(size.astype(np.int32)), "texts": squeeze(asked.text[spread(start, size)])}


def _shared_anchors(requests: pa.Table, frequent: int) -> pa.Table:
    """Tells each block which of its anchors other documents have too (1), and which of these are frequent (2)."""
    anchors = [expand(x, np.uint64) for x in requests["anchors"].to_pylist()]
    several = np.concatenate([expand(x, np.bool_) for x in requests["several"].to_pylist()])
    _, which, blocks = np.unique(np.concatenate(anchors), return_inverse=True, return_counts=True)
    counts = np.concatenate([expand(x, np.int32) for x in requests["counts"].to_pylist()])
    common = blocks + np.bincount(which, several) > 1
    shared = (common * (1 + (np.bincount(which, counts) >= frequent))).astype(np.uint8)[which]
    return _answers(requests, np.split(shared, np.cumsum([len(a) for a in anchors])[:-1]))


def _answers(requests: pa.Table, found: list[np.ndarray]) -> pa.Table:
    return pa.table({"part": requests["part"], "block": requests["block"], "found": pa.array([squeeze(x) for x in found], pa.binary())})


def first_owners(contexts: list[tuple[bytes, int]], docs: list[int]) -> list[np.ndarray]:
    """For each string of each context (text, place of the anchor), the smallest doc_id of any context that has it.

    Each anchor is sorted as one symbol, since no string starts or ends inside it.
    """
    joined = np.frombuffer(b"\xff".join(text for text, _ in contexts) + b"\xff", np.uint8)  # no text has this byte
    sizes = np.array([len(text) for text, _ in contexts], np.int64)
    heads = np.cumsum(sizes + 1) - sizes - 1
    known: dict[bytes, int] = {}
    anchors = heads + [at for _, at in contexts]
    symbols = joined.astype(np.int64)
    symbols[anchors] = [known.setdefault(text[at:at + ANCHOR], 256 + len(known)) for text, at in contexts]
    single = np.ones(len(joined), bool)
    single[(anchors[:, None] + np.arange(1, ANCHOR)).ravel()] = False
    ordered = np.flatnonzero(single)[suffix_array(symbols[single])]
    which = np.searchsorted(heads, ordered, "right") - 1
    inside = ordered + SPAN <= heads[which] + sizes[which]
    ordered, which = ordered[inside], which[inside]
    strings = np.lib.stride_tricks.sliding_window_view(joined, SPAN)
    new = np.append(True, (strings[ordered[1:]] != strings[ordered[:-1]]).any(1))
    classes = np.cumsum(new) - 1
    least = np.minimum.reduceat(np.array(docs, np.int64)[which], np.flatnonzero(new))
    at = np.zeros(len(joined), np.int64)
    at[ordered] = least[classes]
    return [at[head:head + size - SPAN + 1] for head, size in zip(heads.tolist(), sizes.tolist())]


def comparable(around: Surroundings) -> np.ndarray:
    """The classes that can share a string with another of their anchor, anchor by anchor."""
    order = around.first.argsort()
    first = around.first[order]
    at, anchor = around.start[first] + around.place[first], around.anchor[first]
    alike = np.zeros(len(first), bool)
    for start, stop in ((at - BESIDE, at + ANCHOR), (at, at + ANCHOR + BESIDE)):
        whole = np.flatnonzero((start >= around.start[first]) & (stop <= around.stop[first]))
        ascending = whole[start[whole].argsort(kind="stable")]
        side = range_hashes(around.text, start[ascending], stop[ascending]) ^ anchor[ascending]
        _, which, counts = np.unique(side, return_inverse=True, return_counts=True)
        alike[ascending[counts[which] > 1]] = True
    found = order[alike]
    return found[around.anchor[around.first[found]].argsort(kind="stable")]


def _earlier_strings(requests: pa.Table) -> pa.Table:
    """Tells each block which strings of its surroundings start in an earlier document."""
    anchors, lengths, places, owners, texts = ([expand(x, kind) for x in requests[k].to_pylist()] for k, kind in (
        ("anchors", np.uint64), ("lengths", np.int32), ("places", np.uint8), ("owners", np.int64), ("texts", np.uint8)))
    stop = np.cumsum(np.concatenate(lengths), dtype=np.int64)
    start, doc = stop - np.concatenate(lengths), np.concatenate(owners)
    around = Surroundings(np.concatenate(texts), start, stop, np.concatenate(places).astype(np.int64), np.concatenate(anchors), doc)
    # Surroundings like no other have nothing to sort: their strings are those of their first document.
    earliest = np.repeat(around.least, around.strings)
    alike = comparable(around)
    first = around.first[alike]
    text, starts, stops, at = around.text.tobytes(), start[first].tolist(), stop[first].tolist(), around.place[first].tolist()
    new = np.flatnonzero(np.append(True, around.anchor[first][1:] != around.anchor[first][:-1])[:len(first)])
    held, low = np.cumsum((stop - start)[first]), 0
    for high in [*new[1:].tolist(), len(first)] if len(first) else []:
        if high == len(first) or held[high - 1] - (held[low - 1] if low else 0) >= SORTED_BYTES:  # whole anchors at a time
            found = first_owners([(text[starts[i]:stops[i]], at[i]) for i in range(low, high)], around.least[alike[low:high]].tolist())
            earliest[spread(around.offset[alike[low:high]], around.strings[alike[low:high]])] = np.concatenate(found)
            low = high
    sizes = around.strings[around.which]
    earlier = around.of_all(earliest) < np.repeat(doc, sizes)
    ends = np.cumsum([len(x) for x in anchors])[:-1]
    return _answers(requests, np.split(earlier, np.append(0, np.cumsum(sizes))[ends]))


def _spans(row: dict, parts: int) -> Iterator[dict]:
    """What each document of a block repeats, from the answers of all partitions."""
    runs = Runs(row)
    asked = runs.shared(row["answers"], parts)
    by_part = {a["part"]: a["found"] for a in row["answers"] if a["step"] == 2}
    repeated = np.zeros(int(asked.strings.sum()), bool)
    for k, own in slices(anchor_owner(asked.anchor[asked.first], parts), parts):
        repeated[spread(asked.offset[own], asked.strings[own])] = expand(by_part[k], np.bool_)
    starts, sizes = np.zeros(len(runs.text) + 1, bool), asked.strings[asked.which]
    starts[spread(asked.start, sizes)] = asked.of_all(repeated) | np.repeat(asked.least[asked.which] < asked.owner, sizes)
    reach = np.cumsum(starts, dtype=np.int32)
    covered = reach[:-1] - np.concatenate([np.zeros(min(SPAN, len(runs.text)), np.int32), reach[:-1 - SPAN]]) > 0
    at = 0
    for doc_id, size in zip(row["doc_id"], row["sizes"]):
        own, text = covered[at:at + size], runs.text[at:at + size]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]]))).tolist()
        yield {"doc_id": doc_id, "n_bytes": size, "spans": [{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])],
               "kept_sha256": hashlib.sha256(text[~own].tobytes()).hexdigest()}
        at += size


def repeated_passages(docs: DataFrame, block_bytes: int = BLOCK_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_bytes, spans, kept_sha256): the byte ranges that each document repeats from earlier ones.

    A null text is empty.  A null doc_id counts as the smallest.  Rows with the
    same doc_id do not remove each other's bytes.
    """
    texts = text_blocks(docs, block_bytes)
    blocks = StoredBlocks(texts, 2 * texts.rdd.getNumPartitions())
    parts = blocks.rows.count() // BLOCKS_PER_PART + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema({"part": pa.int32(), "block": pa.int64()} | {k: pa.binary() for k in (
            "anchors", "several", "counts", "lengths", "texts", "places", "owners")})
        for row in single_rows(batches):
            yield pa.RecordBatch.from_pylist(list(_ask(row, parts, row.get("answers"))), kinds)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct({"start": pa.int64(), "stop": pa.int64()})
        kinds = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(span), "kept_sha256": pa.string()})
        for row in single_rows(batches):
            yield pa.RecordBatch.from_pylist(list(_spans(row, parts)), kinds)

    def shared_anchors(requests: pa.Table) -> pa.Table:
        return _shared_anchors(requests, frequent)

    shared = saved(blocks.rows.mapInArrow(ask, REQUEST).repartition(parts, "part").groupBy("part").applyInArrow(shared_anchors, ANSWER)).withColumn("step", F.lit(1))
    earlier = saved(blocks.with_answers(shared).mapInArrow(ask, REQUEST).repartition(parts, "part").groupBy("part").applyInArrow(_earlier_strings, ANSWER))
    return blocks.with_answers(shared.unionByName(earlier.withColumn("step", F.lit(2)))).mapInArrow(spans, SPANS)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document of the folder repeats from documents with smaller ids."""
    found = repeated_passages(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
