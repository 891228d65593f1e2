"""The prefix trie of many conversations: what they share turn by turn.

Each turn gets the digest of all turns up to it, so equal beginnings have equal
digests.  Conversations are first grouped by blocks of several turns.  Where
all that follow a common beginning have the same next block, its turns are
nodes as they are; only where they differ are the blocks taken apart, to find
the turn at which they part.  Texts are read once, and only digests and lengths
are shuffled.

Sums over a subtree need no walk through the trie.  Each node belongs to its
smallest conversation, so the nodes of a subtree are those that belong to the
conversations passing through its top, from there on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.texts import saved

BLOCK_TURNS = 4
CROWDED = 1_000  # a parent of more than this part of all nodes is looked up without a shuffle
IDS_PER_CHUNK = 50_000


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def turn_blocks(turns: DataFrame, ids: DataFrame, block_turns: int) -> DataFrame:
    """(conv_id, chain, total): the blocks of every conversation, the first one being the root alone.

    `chain` has each turn's depth, digest (`node`), that of the turn before
    (`up`), its length and that of all before it; `total` is the length of the
    whole conversation.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    plain = turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
                         F.length(text).cast("long").alias("size"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = plain.withColumns({"depth": F.row_number().over(order).cast("long"), "total": F.sum("size").over(whole),
                                "prefix": F.coalesce(F.sum("size").over(before), F.lit(0))})
    own = placed.withColumns({"a": F.xxhash64("a", "b", "depth"), "b": F.xxhash64("b", "a", "depth")})
    up = {f"up_{k}": F.coalesce(F.bit_xor(k).over(before), F.lit(0)) for k in "ab"}
    turn = F.struct("depth", _key(F.col("up_a"), F.col("up_b")).alias("up"),
                    _key(F.col("up_a").bitwiseXOR(F.col("a")), F.col("up_b").bitwiseXOR(F.col("b"))).alias("node"), "size", "prefix")
    blocks = (own.withColumns(up).select("conv_id", "total", F.floor((F.col("depth") - 1) / block_turns).alias("block"), turn.alias("turn"))
              .groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("chain"), F.first("total").alias("total")))
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("depth"), _key(F.lit(None).cast("long"), F.lit(None).cast("long")).alias("up"), _key(zero, zero).alias("node"),
                    zero.alias("size"), zero.alias("prefix"))
    lengths = plain.groupBy("conv_id").agg(F.sum("size").alias("total"))
    tops = ids.select(F.col("conv_id").cast("long")).distinct().join(lengths.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return blocks.select("conv_id", "chain", "total").unionByName(
        tops.select("conv_id", F.array(root).alias("chain"), F.coalesce("total", zero).alias("total")))


def by_node(blocks: DataFrame, sums: dict[str, Column], merged: dict[str, Column]) -> DataFrame:
    """One row per node with aggregates over the conversations that pass through it.

    `sums` are taken over conversations with equal blocks; `merged` joins these
    results where blocks that differ share their first turns.
    """
    last = F.element_at("chain", -1)["node"]
    distinct = saved(blocks.groupBy(last.alias("end")).agg(F.first("chain").alias("chain"), *[v.alias(k) for k, v in sums.items()]))
    # One aggregate finds the blocks without a sibling; they are named by their own end, which no other block has.
    alone = (distinct.groupBy(F.col("chain")[0]["up"].alias("up")).agg(F.count(F.lit(1)).alias("blocks"), F.min("end").alias("end"))
             .where("blocks = 1").select("end", F.lit(True).alias("alone")))
    turns = distinct.join(alone, "end", "left").select("alone", F.explode("chain").alias("turn"), *sums).select("alone", "turn.*", *sums)
    parted = turns.where("alone is null").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("depth", "up", "size", "prefix")], *[v.alias(k) for k, v in merged.items()])
    return turns.where("alone").drop("alone").unionByName(parted)


def ending_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of the conversations that end in a node, in order, joined by commas.

    The ids of a node are put in order and joined in several tasks; only the
    joined parts meet to be hashed one after the other.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[int, int, int, list[str]]] = []
            for a, b, conv_id in zip(*(batch[k].to_pylist() for k in ("a", "b", "conv_id"))):
                if not parts or parts[-1][:2] != (a, b) or len(parts[-1][3]) >= IDS_PER_CHUNK:
                    parts.append((a, b, conv_id, []))
                parts[-1][3].append("" if conv_id is None else str(conv_id))
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "first": first, "ids": ",".join(ids)} for a, b, first, ids in parts], chunks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if key != (row["a"], row["b"]):
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (row["a"], row["b"]), hashlib.sha256(row["ids"].encode())
                else:
                    state.update(f",{row['ids']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(digests.types)], schema=digests)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], schema=digests)

    chunks = pa.schema({"a": pa.int64(), "b": pa.int64(), "first": pa.int64(), "ids": pa.string()})
    digests = pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()})
    ordered = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    joined = ordered.mapInArrow(join, "a long, b long, first long, ids string")
    hashed = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")
    return hashed.select(_key(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turn, role, text), the empty one included.

    Turns are ordered by `turn`, null first; a null role or text is empty, and
    rows of one turn follow each other.  `ids` can name conversations without
    turns too.  A node is named by its smallest conversation and its depth.
    saved_tokens is what a cache of the subtree's texts saves, in characters.
    No conversations give no rows.
    """
    blocks = saved(turn_blocks(turns, ids if ids is not None else turns, block_turns))
    found = by_node(blocks, {"n_convs": F.count(F.lit(1)), "conv_id": F.min("conv_id"), "total": F.sum("total")},
                    {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id"), "total": F.sum("total")})
    children = found.groupBy("up").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("up", "node")
    nodes = saved(found.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))

    owners = nodes.groupBy("conv_id").agg(F.sum("size").alias("own"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    owned = blocks.select("conv_id", "chain").join(owners, "conv_id", "left").fillna(0, ["own", "n_leaves"])
    sums = {k: F.sum(k) for k in ("own", "n_leaves")}
    below = by_node(owned, sums, sums).select("node", *sums)

    # A chain of nodes with one owner hangs from the node above its first; that one's owner is looked up.
    chain = Window.partitionBy("conv_id").orderBy("depth")
    placed = nodes.withColumns({"above": F.coalesce(F.sum("size").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
                                "head": F.lag("depth").over(chain).isNull()})
    parents = nodes.where("n_children > 0").select(F.col("node").alias("up"), F.col("conv_id").alias("parent"), "n_children")
    limit = nodes.count() / CROWDED
    crowded = F.broadcast(parents.where(F.col("n_children") > limit).select("up", F.col("parent").alias("crowded_parent")))  # at most CROWDED rows
    heads = placed.where("head and depth > 0").select("node", "up").join(crowded, "up", "left")
    others = heads.where("crowded_parent is null").join(parents.where(F.col("n_children") <= limit), "up").select("node", "parent")
    hung = heads.where("crowded_parent is not null").select("node", F.col("crowded_parent").alias("parent")).unionByName(others)

    last = Window.partitionBy("conv_id")
    tail = F.element_at("chain", -1)
    ends = (blocks.select("conv_id", tail["depth"].alias("depth"), tail["node"].alias("node"))
            .withColumn("deepest", F.max("depth").over(last)).where("depth = deepest").select("node.a", "node.b", "conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    rows = placed.join(below, "node").join(hung, "node", "left").join(ending_digests(saved(ends)), "node", "left")
    every = F.col("total") - F.col("n_convs") * F.col("prefix")
    return rows.select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                       "n_leaves", (every - F.col("own") + F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"))
