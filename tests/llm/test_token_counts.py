from __future__ import annotations

import base64

from hypothesis import given
from hypothesis import strategies as st
from made_docs import docs_of

from wattline.llm.token_counts import PieceCounter, count_tokens


def greedy(text, tokens):
    """Counts the pieces by cutting the longest token off, again and again."""
    count = 0
    while text:
        text = text[max([1, *(len(t) for t in tokens if text.startswith(t))]):]
        count += 1
    return count


@given(st.sets(st.text("abc", min_size=1, max_size=6), max_size=12), st.text("abcd", max_size=40))
def test_counts_equal_cutting_pieces(tokens, text):
    tokens = [t.encode() for t in tokens]
    assert PieceCounter(tokens).count(text.encode()) == greedy(text.encode(), tokens)


def test_documents(spark, scratch):
    tokens = [b" the", b" th", b"eo", b"ory", b" a", "é".encode()]
    path = f"{scratch}/made.vocabulary"
    with open(path, "wb") as out:
        out.writelines(base64.b64encode(t) + b" %d\n" % k for k, t in enumerate(tokens))
    texts = [None, "", " \n", "the theory", "a é the", "the " * 30_000]
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs_of(spark, texts, n_words="1"), path).collect()}
    want = [(len(ws), sum(greedy(b" " + w, tokens) for w in ws)) for ws in ((t or "").encode().split() for t in texts)]
    assert found == dict(enumerate(want))
    assert count_tokens(docs_of(spark, texts).limit(0), path).count() == 0
