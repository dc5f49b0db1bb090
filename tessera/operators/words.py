"""Tokenising text lines and counting words.

Counting is a keyed sum of ones. Spark aggregates each partition before the
shuffle (partial aggregation), so a word that makes up a third of all tokens
still reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens


def tokenize(df: DataFrame, text_col: str = "value", keep: Sequence[str] = (), with_pos: bool = True) -> DataFrame:
    """One row per token of ``text_col``: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    A NULL text gives no rows, an empty text one empty word, an all-space text none.
    """
    words = tokens(F.col(text_col))
    if with_pos:
        return df.select(*keep, F.posexplode(words).alias("pos", "word"))
    return df.select(*keep, F.explode(words).alias("word"))


def count_words(df: DataFrame, text_col: str = "value", by: Sequence[str] = (), count_col: str = "number") -> DataFrame:
    """Occurrences of each word, optionally kept apart by the ``by`` columns."""
    exploded = tokenize(df, text_col, keep=by, with_pos=False)
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(count_col))
