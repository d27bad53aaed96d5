"""Text keys for grouping spellings of the same place."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


def _make_place_key_udf():
    # Built inside a function so the closure ships by value to executors.
    def key(text):
        collapsed = " ".join(text.split()).lower()
        decomposed = unicodedata.normalize("NFD", collapsed)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(key, na_action="ignore")

    return F.pandas_udf(keys, T.StringType())


def place_key(text: Column) -> Column:
    """Normal form of a place name: surrounding space trimmed, inner runs of
    space collapsed, lower case, accents removed (canonical decomposition with
    combining marks dropped). Spark has no built-in Unicode normaliser, so this
    runs as an Arrow-batched pandas function; callers apply it to distinct
    spellings only.
    """
    return _make_place_key_udf()(text)
