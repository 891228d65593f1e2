from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from made_docs import docs_of

from wattline.llm.blocks import expand, squeeze
from wattline.llm.repeated_passages import _ask, _shared_anchors, repeated_passages
from wattline.llm.suffix_array import suffix_array


@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode),
                 st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 12)).map(lambda x: (x[0] * x[1]).encode())))
def test_suffix_array_equals_sorting(text):
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def by_hand(texts):
    """Removed byte positions of each (doc_id, text)."""
    data = [(i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, t in data:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(first.get(t[k:k + 50], i), i)
    return [(i, t, {p for k in range(len(t) - 49) if first[t[k:k + 50]] < i for p in range(k, k + 50)}) for i, t in data]


@pytest.mark.parametrize("block_bytes, frequent", [(500, 5_000), (1 << 23, 5_000), (500, 3), (1 << 23, 3), (500, 1)])
def test_spans_equal_a_search_of_all_strings(spark, block_bytes, frequent):
    rng = random.Random(9)
    def prose(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [prose(rng.randint(40, 160)) for _ in range(6)]
    texts = [(0, None), (1, ""), (2, "x" * 400), (3, "x" * 49), (4, "x" * 50)]
    for k in range(5, 60):
        texts.append((k, "".join(rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.5 else prose(rng.randint(0, 80))
                                 for _ in range(rng.randint(0, 6)))))
    texts += [(70, texts[20][1]), (69, texts[21][1]), (69, texts[21][1])]
    rows = repeated_passages(docs_of(spark, texts, spans="1", block="2"), block_bytes, frequent).collect()
    found = sorted((r.doc_id, r.n_bytes, r.kept_sha256, [tuple(s) for s in r.spans]) for r in rows)
    want = []
    for doc_id, text, gone in by_hand(texts):
        edges = sorted({p for p in gone if p - 1 not in gone} | {p + 1 for p in gone if p + 1 not in gone} - gone)
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        want.append((doc_id, len(text), hashlib.sha256(kept).hexdigest(), list(zip(edges[::2], edges[1::2]))))
    assert found == sorted(want)


def test_surroundings_of_a_frequent_anchor_are_spread():
    line = "This made-up licence line stands in every document of the test."
    texts = [f"{k:032x}"[::-1] + line for k in range(200)]
    parts, rows = 16, []
    for block in range(4):
        own = texts[block::4]
        row = {"doc_id": list(range(block, 200, 4)), "sizes": [len(t) for t in own], "block": block,
               "text": squeeze(np.frombuffer("".join(own).encode(), np.uint8))}
        rows.append(row)
    first = pa.Table.from_pylist([r for row in rows for r in _ask(row, parts, None)])
    answers = [_shared_anchors(first.filter(pc.equal(first["part"], k)), 100).to_pylist() for k in set(first["part"].to_pylist())]
    loads = Counter()
    for row in rows:
        mine = [a | {"step": 1} for part in answers for a in part if a["block"] == row["block"]]
        for request in _ask(row, parts, mine):
            loads[request["part"]] += len(expand(request["lengths"], np.int32))
    assert len(loads) == parts and max(loads.values()) < 2 * sum(loads.values()) / parts


def test_anchors_are_dealt_evenly():
    text = np.random.default_rng(4).integers(97, 123, 100_000).astype(np.uint8)
    row = {"doc_id": [1], "sizes": [len(text)], "block": 0, "text": squeeze(text)}
    loads = [len(expand(r["anchors"], np.uint64)) for r in _ask(row, 16, None)]
    assert len(loads) == 16 and max(loads) < 1.5 * sum(loads) / 16


def test_empty_table(spark):
    assert repeated_passages(docs_of(spark, ["x"]).limit(0)).count() == 0
