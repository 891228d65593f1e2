from __future__ import annotations

import random
import re

import pytest
from made_docs import docs_of

from wattline.llm.decontamination import contaminated_words, find_passages, positional_index


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def by_hand(text, items, window, reach):
    words, hit, exact, near = words_of(text), set(), set(), set()
    for item_id, item in items:
        asked = words_of(item)
        for start in range(max(len(asked) - window, 0) + 1 if asked else 0):
            part = asked[start:start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    exact.add(item_id)
            if any(set(part) <= set(words[at:at + reach]) for at in range(len(words))):
                near.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in exact if i is not None), sorted(str(i) for i in near if i is not None)


@pytest.mark.parametrize("query_bytes", [1, 1 << 20])
def test_matches_equal_a_plain_search(spark, query_bytes):
    rng = random.Random(2)
    some = [f"w{k}" for k in range(8)] + ["É", "x-y", "Ab9"]
    texts = [None, "", "...", "w1"] + [" ".join(rng.choice(some) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    items = [(10, "w1 w2"), (9, texts[10]), (9, texts[10]), (2, texts[20][5:40]), (3, None), (4, "--"), (None, texts[12]),
             (100, "W3, w4! w5")] + [(k, " ".join(rng.choice(some) for _ in range(5))) for k in range(11, 30)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_of(spark, texts, items="'clash'", first="0")
    found = find_passages(positional_index(docs, gap=12, words=100), bench, 4, 6, query_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        n, hit, exact, near = by_hand(texts[row.doc_id], items, 4, 6)
        assert (row.n_words, row.n_hit, row["items"], row.near) == (n, hit, exact, near), texts[row.doc_id]


def test_words_near_each_other_in_any_order(spark):
    items = spark.createDataFrame([(1, "rare blue fish swims")], "item_id long, text string")
    docs = docs_of(spark, ["the fish swims, a rare one, blue", "rare blue fish " + "x " * 50 + "swims"])
    rows = {r.doc_id: r.near for r in contaminated_words(docs, items).collect()}
    assert rows == {0: ["1"], 1: []}


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contaminated_words(docs_of(spark, ["a b"]).limit(0), items).count() == 0
    (row,) = contaminated_words(docs_of(spark, ["a b"]), items.limit(0)).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
