from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest
from made_docs import docs_of

from wattline.llm.katz_scoring import Discounts, score_documents


class ByHand:
    """The same model with plain dictionaries."""

    def __init__(self, texts):
        seqs = [["<s>", *t.lower().split(), "</s>"] for t in texts]
        self.one = Counter(w for s in seqs for w in s[1:])
        self.two = Counter(p for s in seqs for p in zip(s, s[1:]))
        self.total = sum(self.one.values())
        self.history = Counter(w for s in seqs for w in s[:-1])
        self.d1, self.d2 = (Discounts([sum(c == r for c in n.values()) for r in range(1, 7)]).factors for n in (self.one, self.two))

    def word(self, w):
        mass = {v: c * self.d1[min(c, 6)] for v, c in self.one.items()}
        total = self.total + (sum(mass.values()) == self.total)
        return mass[w] / total if w in mass else 1 - sum(mass.values()) / total

    def pair(self, h, w):
        seen = {v: c * self.d2[min(c, 6)] for (g, v), c in self.two.items() if g == h}
        if not seen:
            return self.word(w)
        total = self.history[h] + (abs(sum(seen.values()) - self.history[h]) < 1e-9)
        if w in seen:
            return seen[w] / total
        return (1 - sum(seen.values()) / total) / (1 - sum(map(self.word, seen))) * self.word(w)


@pytest.mark.parametrize("block_words", [30, 1_000_000])
def test_scores_equal_the_model_by_hand_and_add_up_to_one(spark, block_words):
    rng = random.Random(6)
    texts = [None, "", "New words Only here"] + [
        " ".join(f"w{min(int(rng.expovariate(0.4)), 30)}" for _ in range(rng.randint(1, 25))) for _ in range(80)]
    docs = docs_of(spark, texts, held_out="doc_id % 4 = 2", block="1")
    model = ByHand([t or "" for k, t in enumerate(texts) if k % 4 != 2])
    rows = score_documents(docs, block_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = ["<s>", *(texts[row.doc_id] or "").lower().split(), "</s>"]
        assert row.score == pytest.approx(sum(log10(model.pair(*p)) for p in zip(words, words[1:])))
        assert row.base_score == pytest.approx(sum(log10((model.one[w] + 1) / (model.total + len(model.one) + 1)) for w in words[1:]))
        assert (row.n_tokens, row.train_tokens) == (len(words) - 1, model.total)
        assert row.n_known == sum(model.one[w] > 0 for w in words[1:])
    for h in ["<s>", "w0", "w3", "w9", "unseen"]:
        assert sum(model.pair(h, w) for w in [*model.one, "unknown"]) == pytest.approx(1)


def test_odd_tables(spark):
    docs = docs_of(spark, ["a b", "a"], held_out="true")
    assert {r.train_tokens for r in score_documents(docs).collect()} == {0}
    assert score_documents(docs.limit(0)).count() == 0
