from __future__ import annotations

import random

import numpy as np
from made_docs import docs_of

from wattline.llm.toxicity import Marks, drop_toxic, fit_chain, sigmoid, score_documents, toxicity_chain


def made_corpus(spark, n=600):
    """Made-up documents; a third holds abuse, in one of three forms."""
    rng = random.Random(7)
    plain = [f"word{k}" for k in range(200)]
    texts, labels = [], []
    for k in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        if k % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Idiot", "trash,", "grobi" + rng.choice("abcdef")])
        texts.append(" ".join(words))
        labels.append((k, int(k % 3 == 0)))
    return docs_of(spark, texts, p_toxic="'clash'"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_documents_are_judged_right(spark):
    docs, labels = made_corpus(spark)
    chain = toxicity_chain(docs, labels.filter("doc_id % 2 = 0"))
    rows = score_documents(docs, chain).filter("doc_id % 2 = 1").collect()
    wrong = [r for r in rows if (r.p_toxic >= 0.5) != (r.doc_id % 3 == 0)]
    assert len(wrong) <= 3
    insulted = [r for r in rows if "Idiot" in r.text]
    assert sum(max(r.p_kind_1, r.p_kind_2) > 0.5 for r in insulted) >= 0.9 * len(insulted)
    kept = drop_toxic(docs, chain)
    assert kept.columns == docs.columns and kept.count() < docs.count() * 0.7


def test_words_with_equal_counts_all_count(spark):
    # Made-up abuse: each word stands in as many documents as the others, but not in the same ones.
    abuse = ["grobian", "lump", "schuft", "schufte"]
    texts = [f"word{k % 7} {abuse[k % 4]} end" if k < 40 else f"word{k % 7} end" for k in range(200)]
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(200)], "doc_id long, toxic int")
    chain = toxicity_chain(docs_of(spark, texts), labels)
    found = score_documents(docs_of(spark, abuse), chain).collect()
    assert {r.text for r in found if r.p_toxic >= 0.5} == set(abuse)


def test_rare_abusive_words_all_count(spark):
    # Made-up abuse: 300 words in four documents each.
    texts = [f"word{k % 50} {'q' + chr(97 + k % 300 // 26) + chr(97 + k % 300 % 26) + 'x' if k < 1_200 else 'and'} end" for k in range(12_000)]
    labels = spark.createDataFrame([(k, int(k < 1_200)) for k in range(12_000)], "doc_id long, toxic int")
    found = score_documents(docs_of(spark, texts[:300] + ["word1 and end"]), toxicity_chain(docs_of(spark, texts), labels)).collect()
    assert sum(r.p_toxic >= 0.5 for r in found) == 300


def test_kinds_of_abuse_come_from_the_labels(spark):
    # Made-up abuse in an invented language: two sets of words that never meet.
    sets = [["blarg", "snorv", "quimp"], ["zottel", "fratz", "knurps"]]
    rng = random.Random(5)
    texts = [" ".join([f"word{rng.randrange(50)}", *(rng.sample(sets[k % 2], 2) if k < 120 else []), "end"]) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(400)], "doc_id long, toxic int")
    found = score_documents(docs_of(spark, texts), toxicity_chain(docs_of(spark, texts), labels)).collect()
    kinds = {(r.doc_id % 2 if r.doc_id < 120 else None, r.p_kind_1 > 0.5, r.p_kind_2 > 0.5) for r in found}
    assert kinds in ({(0, True, False), (1, False, True), (None, False, False)}, {(1, True, False), (0, False, True), (None, False, False)})


def test_chain_feeds_earlier_categories_to_later_models():
    rng = np.random.default_rng(3)
    rows = (rng.random((900, 4)) < 0.4).astype(float)
    first = ((rows[:, 0] + rows[:, 1]) > 0).astype(float)
    marks = Marks([np.flatnonzero(row).tolist() for row in rows], 4)
    weights = fit_chain(marks, np.array([first, first]).T, np.arange(900) % 3)
    assert [len(w) for w in weights] == [5, 6]
    assert weights[1][-1] > 0.5  # the first probability counts for the second category
    assert ((sigmoid(np.hstack([rows, np.ones((900, 1))]) @ weights[0]) > 0.5) == first).all()


def test_odd_inputs(spark):
    docs, labels = made_corpus(spark, 30)
    odd = docs_of(spark, [None, "", "x" * 100_000, "idiot " * 50_000])
    untaught = toxicity_chain(docs, labels.limit(0))
    assert {r.p_toxic < 1e-6 for r in score_documents(odd, untaught).collect()} == {True}
    one_sided = toxicity_chain(docs, labels.selectExpr("doc_id", "0 as toxic").union(labels.selectExpr("null", "1")))
    assert drop_toxic(odd, one_sided).count() == 4
    assert drop_toxic(odd.limit(0), untaught).count() == 0
