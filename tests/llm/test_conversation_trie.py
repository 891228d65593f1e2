"""The prefix trie against a plain one built in memory, on made-up conversations."""

import hashlib
import random

import pytest

from wattline.llm.conversation_trie import prefix_trie


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in members if len(talks[c]) == len(path))))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children, leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(talks, spark):
    rows = [(c, k if k else None, role or None, text or None) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return turns, spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("block_turns", [1, 4])
def test_equals_a_plain_trie(spark, block_turns):
    chance = random.Random(5)
    talks = {c: [(chance.choice(["user", ""]), "x" * chance.choice([0, 1, 1, 7])) for _ in range(chance.randrange(12))] for c in range(60)}
    talks |= {c: talks[7] for c in range(100, 130)} | {200: [], 201: [("user", "ä")] * 9, 202: [("user", "ä")] * 8, 203: [("user", "ä")] * 4}
    turns, ids = rows_of(talks, spark)
    assert sorted(map(tuple, prefix_trie(turns, ids, block_turns).collect()), key=str) == plain_trie(talks)


def test_no_conversations(spark):
    turns, ids = rows_of({}, spark)
    assert prefix_trie(turns, ids).count() == 0
