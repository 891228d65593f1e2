"""Small document tables for the corpus tests; every text here is made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, **extra):
    """Documents from (doc_id, text) pairs or from texts alone, over three partitions."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, None, "src0", len(t or "")) for i, t in rows]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, value in extra.items():
        frame = frame.selectExpr("*", f"{value} as {name}")
    return frame
