"""Packing of documents into token sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  The pieces, in an
order that mixes their lengths, are placed online into a fixed number of open
sequences: each goes where it leaves the least space.  A bitset has one bit for
each amount of free space that some open sequence has, so the best fit is its
lowest bit from the piece's length on.  When nothing fits and no more sequences
may be open, the fullest closes.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from wattline.llm.texts import documents, saved

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
PIECES_PER_TASK = 1_000_000
END = 0
# How byte-level vocabularies split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenIds:
    """Token ids of whole texts, as the tokenizer gives them.

    A byte-level vocabulary whose ids follow its merges is encoded by ranks,
    which is several times faster and gives the same ids.  Any other tokenizer,
    and any text that names one of its added tokens, is used as it is.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = merge_ranks(json.loads(self.tokenizer.to_str()))
        self.by_rank = ranks and Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> np.ndarray:
        if self.by_rank and not any(token in text for token in self.added):
            return self.by_rank.encode_to_numpy(text, disallowed_special=())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """The rank of each token's bytes, if merging by rank gives the ids of a tokenizer with these settings."""
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
             and not settings["normalizer"] and not any(model.get(k) for k in (
                 "dropout", "ignore_merges", "byte_fallback", "continuing_subword_prefix", "end_of_word_suffix")))
    if not plain:
        return None
    # A byte that prints stands for itself; the others take the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        return None
    added = {token["content"] for token in settings["added_tokens"]}
    return {bytes(byte[c] for c in token): k for token, k in model["vocab"].items() if token not in added}


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """One tokenizer for all tasks of a Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenIds(path)


def cut_points(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: all are full but the first."""
    first = length % most or min(length, most)
    return [(0, first)] + [(start, most) for start in range(first, length, most)]


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of all documents, each ended by the id 0.

    `tokenizer` is a tokenizer file that every task can read.  A null or empty
    text is a piece of one token.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(known.of(text or ""), np.uint32(END)).astype("<u4")
                for piece, (start, length) in enumerate(cut_points(len(ids), most)):
                    own = ids[start:start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own))
            columns = list(zip(*rows)) if rows else [()] * 6
            arrays = [pa.array(column, kind) for column, kind in zip(columns[:5], schema.types)]
            if with_ids:
                arrays.append(pa.array([x.astype(np.int32) for x in columns[5]], schema.types[5]))
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                        "ids_crc32": pa.int64()} | ({"ids": pa.list_(pa.int32())} if with_ids else {}))
    names = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, names)


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, most: int, room: int, number: int = 0):
        self.most, self.room, self.next = most, room, number
        self.free = 0  # bit f: some open sequence has f tokens free
        self.by_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free]
        sequence = found.pop()
        if not found:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open >= self.room:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, free = self.next, self.most
            self.next += 1
        left = free - length
        if left:
            self.free |= 1 << left
            self.by_free.setdefault(left, []).append(sequence)
            self.open += 1
        return sequence, self.most - free


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS, room: int = OPEN_SEQUENCES,
         per_task: int = PIECES_PER_TASK) -> DataFrame:
    """The pieces with their sequence_id and offset; sequences have no gaps.

    Each task packs about `per_task` pieces on its own.  `pieces` should be
    stored, as it is read twice; pieces must not be longer than `most`.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(most, room, TaskContext.get().partitionId() << 40)
        for batch in batches:
            found = [sequences.place(n) for n in batch["length"].to_pylist()]
            columns = [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "sequence_id", "offset"])

    mixed = F.xxhash64("doc_id", "piece", "start", "length")
    tasks = pieces.count() // per_task + 1
    ordered = pieces.repartition(tasks, mixed).sortWithinPartitions(mixed, *pieces.columns)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ordered.mapInArrow(place, f"{columns}, sequence_id long, offset long")


def token_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of whole sequences, from pieces with ids."""
    rows = placed.select("doc_id", "piece", "ids_crc32", "sequence_id", "offset")
    found = pieces.select("doc_id", "piece", "ids_crc32", "ids").join(rows, ["doc_id", "piece", "ids_crc32"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return found.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack(saved(token_pieces(docs, tokenizer)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents in sequences, with the tokenizer that TOKENIZER_DIR names."""
    return pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
