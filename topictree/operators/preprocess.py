"""Turn a document table into a token table with chained projections (no shuffle)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictree.functions.text import clean_text, remove_stop_words, tokenize


def preprocess(
    docs: DataFrame,
    stop_words: Iterable[str],
    text_col: str = "text",
    keep: Iterable[str] = (),
    keep_empty_tokens: bool = True,
) -> DataFrame:
    """Add ``cleaned``, ``words`` and ``filtered`` to a document table.

    ``filtered`` is ``words`` without stop words, in order and with repeats; the
    empty token '' is kept unless ``keep_empty_tokens`` is False.  Columns named
    in ``keep`` are carried along; the raw text is dropped so that caches and
    shuffles downstream never hold it.
    """
    stops = list(stop_words)
    cleaned = docs.select(*keep, clean_text(text_col).alias("cleaned"))
    words = cleaned.select(*keep, "cleaned", tokenize("cleaned").alias("words"))
    filtered = remove_stop_words("words", stops)
    if not keep_empty_tokens:
        filtered = F.filter(filtered, lambda t: t != F.lit(""))
    return words.select(*keep, "cleaned", "words", filtered.alias("filtered"))
