"""Filters of a corpus on tables with clashing columns, null and repeated ids; all rows are made up."""

import pytest

from wattline.llm.decontamination import drop_contaminated
from wattline.llm.exact_dedup import drop_exact_duplicates
from wattline.llm.simhash_dedup import drop_near_duplicates
from wattline.llm.toxicity import drop_toxic, toxicity_chain

SCHEMA = "doc_id long, text string, row long, row_ int, _data string, p_toxic string, _digest string, again_id long, _gone long, digest string"
LONG = " ".join(f"word{k}" for k in range(60))


@pytest.fixture
def docs(spark):
    texts = [(None, LONG), (None, "one of a kind here"), (1, LONG), (1, "another text of its own"), (2, "same row"), (2, "same row"), (3, None)]
    return spark.createDataFrame([(i, t, 5, 6, "a", "b", "c", 7, 8, "d") for i, t in texts], SCHEMA)


def test_copies_go_and_texts_of_shared_ids_stay(docs):
    wanted = {(1, LONG), (None, "one of a kind here"), (1, "another text of its own"), (2, "same row"), (3, None)}
    near = drop_near_duplicates(docs)
    assert near.dtypes == docs.dtypes
    assert sorted(((r.doc_id, r.text) for r in near.collect()), key=str) == sorted(wanted, key=str)
    exact = drop_exact_duplicates(docs)
    assert exact.dtypes == docs.dtypes
    assert {r.text for r in exact.collect()} == {t for _, t in wanted} and exact.count() == 5
    assert drop_near_duplicates(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0


def test_leaks_and_abuse_go(spark, docs):
    items = spark.createDataFrame([(1, LONG), (2, None)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.dtypes == docs.dtypes and kept.count() == 5 and LONG not in {r.text for r in kept.collect()}
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    clean = drop_toxic(docs, toxicity_chain(docs, labels))
    assert clean.dtypes == docs.dtypes and {tuple(r) for r in clean.collect()} == {tuple(r) for r in docs.collect()}
