"""Token counts of documents by greedy longest match, in time linear in the text.

The vocabulary forms a trie.  Each node knows how many whole tokens can be
taken off when the text leaves the trie there, and the node where matching goes
on (its failure link).  Counting follows these links; it never cuts out pieces
and never reads a byte twice.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import WHITE, documents, word_blocks

KEEP_CASE = bytes(0x20 if b in WHITE else b for b in range(256))


class PieceCounter:
    """Counts greedy longest-match tokens of byte strings; bytes outside the vocabulary count as one token each."""

    def __init__(self, tokens: Iterable[bytes]):
        self.steps: list[dict[int, int]] = [{}]
        whole = {0: False}
        for token in (*(bytes([b]) for b in range(256)), *tokens):
            node = 0
            for byte in token:
                if byte not in self.steps[node]:
                    self.steps[node][byte] = len(self.steps)
                    self.steps.append({})
                node = self.steps[node][byte]
            whole[node] = True
        self.link, self.popped = [0] * len(self.steps), [0] * len(self.steps)
        waiting = deque((0, byte, node) for byte, node in self.steps[0].items())
        while waiting:
            parent, byte, node = waiting.popleft()
            if whole.get(node):
                self.popped[node] = 1
            else:
                back, taken = self.link[parent], self.popped[parent]
                while byte not in self.steps[back]:
                    back, taken = self.link[back], taken + self.popped[back]
                self.link[node], self.popped[node] = self.steps[back][byte], taken
            waiting.extend((node, more, child) for more, child in self.steps[node].items())

    def count(self, text: bytes) -> int:
        steps, link, popped = self.steps, self.link, self.popped
        node = taken = 0
        for byte in text:
            while byte not in steps[node]:
                taken += popped[node]
                node = link[node]
            node = steps[node][byte]
        while node:
            taken += popped[node]
            node = link[node]
        return taken


class WordCounts(dict):
    """Tokens of each word with the space before it, remembered for up to `room` words."""

    def __init__(self, counter: PieceCounter, room: int = 1_000_000):
        super().__init__()
        self.counter, self.room = counter, room

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        value = self[word] = self.counter.count(b" " + word)
        return value


@lru_cache(maxsize=1)
def word_counts(vocabulary: str) -> WordCounts:
    """The automaton of a vocabulary file (base64 token and rank per line), built once per Python worker."""
    with open(vocabulary, "rb") as lines:
        return WordCounts(PieceCounter(base64.b64decode(line.split()[0]) for line in lines if line.strip()))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_words, n_tokens): words are split at ASCII white space; a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_counts(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch["data"].to_pylist():
                blocks = [(len(b), sum(map(known.__getitem__, b))) for b in word_blocks(text, KEEP_CASE)]
                words.append(sum(n for n, _ in blocks))
                tokens.append(sum(n for _, n in blocks))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    return plain.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the folder, with the vocabulary that TOKENIZER_DIR names."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
