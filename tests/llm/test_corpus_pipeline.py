from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages_only_drop_rows_and_the_last_packs_the_rest(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    first, counts = docs, [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.dtypes == first.dtypes and docs.exceptAll(first).isEmpty()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
    uses = packed.groupBy("sequence_id").agg({"length": "sum"}).toPandas()["sum(length)"]
    assert uses.max() <= 2048


def test_repeated_and_missing_rows(spark, odd):
    assert run(spark, odd).count() > 0
