from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from made_docs import docs_of

from wattline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, misra_gries

TEXTS = [(4, "a b"), (2, "ab"), (3, "a  b"), (1, "a b "), (9, None), (8, ""), (7, " \n"), (5, "x y"), (6, "xy"),
         (10, "ab"), (11, "ab"), (12, "é \U0001f600"), (13, "é\U0001f600"), (14, "q" * 200_000), (2, "ab")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    out = Counter()
    for bare, members in groups.items():
        sha = hashlib.sha256(bare.encode()).hexdigest()
        keep = min(members)
        for n, member in enumerate(sorted(members)):
            out[member[1], keep[1], len(members), n == 0, sha] += 1
    return out


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_verdicts_match_grouping_by_hand(spark, counters):
    found = exact_duplicates(docs_of(spark, TEXTS, digest="'clash'", row="1"), counters)
    assert Counter(map(tuple, found.collect())) == expected(TEXTS)


def test_one_document_of_each_text_stays_with_its_columns(spark):
    docs = docs_of(spark, TEXTS + [(20, "new"), (20, "other"), (20, "new")])
    kept = drop_exact_duplicates(docs, 2)
    assert kept.columns == docs.columns
    want = Counter(r[1] for r in expected(TEXTS + [(20, "new"), (20, "other"), (20, "new")]) if r[3])
    assert Counter(r.doc_id for r in kept.collect()) == want | Counter({20: 2})


def test_empty_table(spark):
    assert exact_duplicates(docs_of(spark, TEXTS).limit(0)).count() == 0


def test_summary_misses_at_most_its_share():
    values = ["a"] * 50 + list("bcdefghij") * 5 + ["a"] * 10
    batches = [pa.record_batch([pa.array(values[k:k + 7])], ["digest"]) for k in range(0, len(values), 7)]
    (out,) = misra_gries(iter(batches), 3)
    counts = dict(zip(out["digest"].to_pylist(), out["least"].to_pylist()))
    assert len(counts) <= 3 and 60 - len(values) / 4 <= counts["a"] <= 60
