from __future__ import annotations

import random

import numpy as np
import xxhash
from made_docs import docs_of

from wattline.llm.simhash_dedup import components, fingerprint, fingerprint_links, near_duplicates


def by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(values, limit=2):
    """Smallest index reachable from each value, by brute force."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= limit:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprint_matches_the_definition(spark):
    texts = ["", "One", "one two", "one two three", "a b c d a b c", "É x y Z\x0bw", "k " * 999 + "m n"]
    for text in texts:
        assert fingerprint(text.encode()) == by_hand(text)
    assert xxhash.xxh64_intdigest(b"one two three", 42) == spark.sql(
        "select xxhash64('one two three')").first()[0] % (1 << 64)


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(50)]
    base = [rng.choice(words) for _ in range(400)]
    texts = [None, "", " ", "solo", "Solo"]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(30)) for _ in range(30)]
    rows = near_duplicates(docs_of(spark, texts, bits="1", least="2")).collect()
    prints = [by_hand(t) for t in texts]
    assert {r.doc_id: r.bits % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(linked(prints)))


def test_crowded_groups_keep_every_link(spark):
    rng = random.Random(5)
    near = {0}
    while len(near) < 150:
        near.add(rng.choice(sorted(near)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (rng.random() < 0.3))
    values = sorted(near)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    for crowded in (2, 20_000):
        links = fingerprint_links(frame, 2, crowded)
        assert all(((a ^ b) % (1 << 64)).bit_count() for a, b in map(tuple, links.collect()))
        found = components(links.toDF("node", "other")).collect()
        groups = {r.node: r.root for r in found}
        by_root = {}
        for v, r in zip(signed, linked(values)):
            by_root.setdefault(r, set()).add(v)
        assert {frozenset(g) for g in by_root.values()} == {
            frozenset({v for v in signed if groups.get(v, v) == r}) for r in {groups.get(v, v) for v in signed}}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(int(k) + 1, int(k)) for k in np.random.default_rng(1).permutation(60)],
                                  "node long, other long")
    assert {r.root for r in components(links).collect()} == {0}


def test_empty_table(spark):
    assert near_duplicates(docs_of(spark, ["x"]).limit(0)).count() == 0
