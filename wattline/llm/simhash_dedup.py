"""Near-duplicate groups of documents by SimHash fingerprints.

Distinct fingerprints that agree on some blocks of bits are brought together.
Each such group forms a binary trie; a self-join walks pairs of its nodes from
the top, adds up the differing bits and drops a pair of nodes once it exceeds
the allowed distance.  Two fingerprints within the distance agree on at least
two of `max_bits + 2` blocks, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import documents, numbered, saved, whole_groups, without_rows, word_blocks

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CROWDED = 20_000
FREQUENT = 1_000


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each the majority of the same bit in the hashes of all word shingles.

    A text of fewer words has one shingle; a text without words has the fingerprint 0.
    """
    ones, count, tail = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text):
        block = tail + block
        shingles = map(b" ".join, zip(*(block[k:] for k in range(words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(hashes)
        tail = block[-(words - 1):] if words > 1 else []
    if not count and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every document, the 64 bits as a signed integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch["data"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    return plain.mapInArrow(compute, "doc_id long, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(within: int, max_bits: int) -> list[int]:
    """Masks over the bits of `within`: each keeps two of max_bits + 2 blocks of them."""
    bits = [b for b in range(64) if within >> b & 1]
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def close_pairs(values: np.ndarray, starts: np.ndarray, max_bits: int,
                room: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values of one group that differ in at most max_bits bits.

    `values` are distinct and sorted within each group; `starts` has each
    group's first index.  A trie node is a range of values that share their
    leading bits.  At most about `room` node pairs are walked at a time.
    """
    ends = np.append(starts[1:], len(values))
    # For each bit from the top: how many values before an index have it set.
    above = [np.concatenate([[0], np.cumsum(values >> np.uint64(b) & np.uint64(1), dtype=np.int64)])
             for b in range(63, -1, -1)]
    todo = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > room:
            todo += [(depth, part) for part in np.array_split(pairs, 4, axis=1)]
            continue
        if depth == 64:
            one, other = pairs[0], pairs[2]
            yield one[one != other], other[one != other]
            continue
        a, a_end, b, b_end, apart = pairs
        ones = above[depth]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        own = (a == b) & (a_end == b_end)
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, apart]),
            np.stack([a_mid, a_end, b_mid, b_end, apart]),
            np.stack([a, a_mid, b_mid, b_end, apart + 1]),
            np.stack([a_mid, a_end, b, b_mid, apart + 1])[:, ~own],
        ], axis=1)
        a, a_end, b, b_end, apart = children
        lone = (a == b) & (a_end - a == 1)
        todo.append((depth + 1, children[:, (a < a_end) & (b < b_end) & (apart <= max_bits) & ~lone]))


def link_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """For rows sorted by (mask, part, bits): a link from each value to the first of its local component."""
    for table in whole_groups(batches, ["mask", "part"]):
        values = table["bits"].to_numpy().view(np.uint64)
        mask, part = table["mask"].to_numpy(), table["part"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])]))
        group = np.zeros(len(values), np.int64)
        group[starts] = 1
        order = np.lexsort((values, np.cumsum(group)))
        values = values[order]
        root = list(range(len(values)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for ones, others in close_pairs(values, starts, max_bits):
            for i, j in zip(ones.tolist(), others.tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
        tops = np.array([find(i) for i in range(len(values))], np.int64)
        moved = np.flatnonzero(tops != np.arange(len(values)))
        bits = values.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[tops[moved]])], ["bits", "other"])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """(bits, other) links that join all fingerprints within max_bits of each other.

    Groups over `crowded` fingerprints are split again by their remaining bits, in the same way.
    """
    def keyed(rows: DataFrame, masks: list[int]) -> DataFrame:
        table = F.array(*[F.lit(_signed(m)) for m in masks])
        return rows.select("bits", F.explode(table).alias("mask")).withColumn("part", F.expr("bits & mask"))

    whole = (1 << 64) - 1
    first = block_masks(whole, max_bits)
    rows = keyed(distinct.select("bits"), first)
    sizes = rows.groupBy("mask", "part").count()
    shared = rows.join(sizes.filter("count > 1"), ["mask", "part"])
    finer = [keyed(shared.filter((F.col("count") > crowded) & (F.col("mask") == _signed(m))),
                   [m | more for more in block_masks(whole ^ m, max_bits)]) for m in first]
    groups = shared.filter(F.col("count") <= crowded).select("bits", "mask", "part")
    if not shared.filter(F.col("count") > crowded).isEmpty():
        for part in finer:
            groups = groups.unionByName(part)
    ordered = groups.repartition("mask", "part").sortWithinPartitions("mask", "part")
    return ordered.mapInArrow(lambda found: link_groups(found, max_bits), "bits long, other long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for links (node, other): root is the smallest node that can be reached.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then smaller neighbours do.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("node").agg(F.min("other").alias("least"))

    pairs, seen = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")), None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = smallest(both).withColumn("least", F.least("node", "least"))
        large = (both.join(least, "node").filter(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = large.join(smallest(large), "node")
        pairs = saved(small.select("node", F.col("least").alias("other"))
                      .unionByName(small.filter("other <> least").select(F.col("other").alias("node"),
                                                                         F.col("least").alias("other"))).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.withColumnRenamed("other", "root")
        seen = state


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) of every document.

    component_id is the smallest doc_id that links of at most max_bits
    differing bits reach; a null doc_id names none, unless a group has no other.
    Documents without words share the fingerprint 0.  Repeated rows stay repeated.
    """
    prints = saved(fingerprints(docs, words))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows")))
    links = fingerprint_links(distinct, max_bits)
    # A node is its smallest doc_id, then its bits, so that the smallest node names the component.
    node = F.struct("least", "bits")
    one = distinct.select("bits", node.alias("node"))
    other = distinct.select(F.col("bits").alias("other"), node.alias("to"))
    named = links.join(one, "bits").join(other, "other").select("node", F.col("to").alias("other"))
    roots = components(saved(named)).select(F.col("node.bits").alias("bits"), F.col("root.least").alias("reached"))
    owners = saved(distinct.join(roots, "bits", "left").select("bits", "rows", F.coalesce("reached", "least").alias("component_id")))
    # Fingerprints of many documents are at most FREQUENT; theirs are found without a shuffle.
    often = F.col("rows") * FREQUENT > prints.count()
    frequent = F.broadcast(owners.filter(often).drop("rows"))
    others = prints.join(frequent, "bits", "left_anti").join(owners.filter(~often), "bits")
    return prints.join(frequent, "bits").unionByName(others.drop("rows")).select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, with all columns: that with the smallest doc_id, null last."""
    rows, number = numbered(docs)
    found = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), words, max_bits)
    members = saved(found.select(F.col("doc_id").alias("row"), "component_id"))
    ids = rows.select(F.col(number).alias("row"), "doc_id")
    best = members.join(ids, "row").groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("best"))
    return without_rows(rows, number, members.select("row").join(best.select("best.row"), "row", "left_anti"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with its fingerprint and near-duplicate group."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
