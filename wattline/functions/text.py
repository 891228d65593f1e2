"""Text folding for keyword search over plant names.

Spark has no Unicode decomposition function, so folding runs as a vectorised
pandas UDF: Arrow hands each task whole column batches, and the per-value work
is one standard-library call chain.  The UDF body is built inside
:func:`fold_text`, so it travels to the executors by value and needs no
installed package there.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold(text: str | None) -> str | None:
    """Decompose, drop combining marks, map dotless i to i, lower-case."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.replace("ı", "i").lower()


def fold_text(col: Column) -> Column:
    """Case- and accent-insensitive form of ``col``: ``SARIÇAM İLK`` folds like ``Sarıçam ilk``."""

    def fold_batch(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            bare = "".join(ch for ch in ud.normalize("NFD", text) if not ud.combining(ch))
            return bare.replace("ı", "i").lower()

        return values.map(one, na_action="ignore")

    return F.pandas_udf(fold_batch, T.StringType())(col)
