"""Ranked search against a plain scorer, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from wattline.llm.lexical_search import product, search_documents


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, most):
    counts = {d: Counter(words_of(t)) for d, t in docs}
    n_docs, total = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, has in counts.items():
            m = 75 + 25 * sum(has.values()) * n_docs // max(total, 1)
            score = 0
            for word in words_of(text):
                df = sum(word in c for c in counts.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * has[word] // (1000 * has[word] + 12 * m)) if has[word] else 0
            if score:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def test_equals_a_plain_scorer(spark):
    chance = random.Random(3)
    vocabulary = ["Ä", "b2", "CAT", "dog", "e", "ß", "g", "h", "i", "j"]
    text = lambda n: chance.choice([" ", "-", "\n"]).join(chance.choices(vocabulary, range(1, 11), k=n))
    docs = [(k, text(chance.randrange(30))) for k in range(150)] + [(200 + k, "cat dog cat") for k in range(30)] + [(300, None), (301, "-"), (302, "dog " * 9000)]
    items = [(k, text(6)) for k in range(8)] + [(8, None), (9, "zebra"), (10, "cat cat dog")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    wanted = plain_ranking(docs, items, 20)
    for size in (8 << 20, 3_000):
        assert sorted(map(tuple, search_documents(frame, asked, query_bytes=size).collect())) == wanted
    assert search_documents(frame.where("doc_id < 0"), asked).count() == 0
    assert search_documents(frame, asked.where("item_id < 0")).count() == 0


def test_products_stay_exact_for_large_numbers():
    tile = np.full((2, 3), 30_000_000_000, np.int64) + np.arange(3)
    queries = np.array([[400_001, 1], [0, 7], [123_457, 0]], np.int64)
    assert (product(tile, queries) == tile @ queries).all()
