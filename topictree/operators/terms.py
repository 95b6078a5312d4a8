"""Term statistics, vocabularies and IDF, optionally grouped by a ``node`` column.

Every function takes a token table with a ``filtered`` column, of arrays or of
tokens joined by spaces, and a list of grouping columns ``by``.  With ``by=[]`` the whole table is one group; with
``by=["node"]`` each group gets its own vocabulary and IDF, so that terms shared
by a whole group lose their weight.

Counting never joins or re-shuffles the documents, and no row is made per token:
each task counts the terms of a batch of documents at once, in all and once per
document, and a single aggregation adds these counts up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from topictree.operators.features import flat_tokens
from topictree.operators.joins import join_groups


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, null among them, and the values that the numbers stand for."""
    encoded = values.dictionary_encode("encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _batch_statistics(batch: pa.RecordBatch, by: Sequence[str], tokens_col: str) -> list[pa.Array]:
    """The columns of :func:`term_statistics` for the documents of one batch."""
    group = np.zeros(len(batch), np.int64)
    for name in by:
        codes, values = _codes(batch[name])
        group = group * len(values) + codes
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    row, words = flat_tokens(batch[tokens_col])
    term, terms = _codes(words)
    n = max(len(terms), 1)
    # With counts NumPy sorts, which is several times faster here than its search for unique values alone.
    held, _ = np.unique(row * n + term, return_counts=True)
    found, corpus_freq = np.unique(group[row] * n + term, return_counts=True)
    _, doc_freq = np.unique(group[held // n] * n + held % n, return_counts=True)
    place = pa.array(first[found // n])
    return [*[batch[name].take(place) for name in by], terms.take(pa.array(found % n)), pa.array(corpus_freq), pa.array(doc_freq)]


def term_statistics(tokens: DataFrame, by: Sequence[str] = (), tokens_col: str = "filtered") -> DataFrame:
    """``(*by, term, corpus_freq, doc_freq)`` for every term of every group."""
    by = list(by)
    rows = tokens.select(*by, tokens_col)
    counts = [StructField("corpus_freq", LongType()), StructField("doc_freq", LongType())]
    schema = StructType([*[rows.schema[name] for name in by], StructField("term", StringType()), *counts])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(_batch_statistics(batch, by, tokens_col), schema.names)

    counted = rows.mapInArrow(count, schema).groupBy(*by, "term")
    return counted.agg(F.sum("corpus_freq").alias("corpus_freq"), F.sum("doc_freq").alias("doc_freq"))


def document_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n_docs)``: every row counts, including those with no tokens."""
    by = list(by)
    if not by:
        return tokens.agg(F.count(F.lit(1)).alias("n_docs"))
    return tokens.groupBy(*by).agg(F.count(F.lit(1)).alias("n_docs"))


def top_terms(stats: DataFrame, vocab_size: int, min_df: int, by: Sequence[str] = ()) -> DataFrame:
    """Keep the ``vocab_size`` most frequent terms of each group among those in at
    least ``min_df`` documents; ``term_idx`` counts from 0 for the most frequent.

    Ties in frequency are broken by term, so the result is deterministic.  The
    rank filter lets Spark cut each task's rows to the top ``vocab_size`` per
    group before the shuffle, so one huge group costs no more than a small one.
    """
    by = list(by)
    order = [F.col("corpus_freq").desc(), F.col("term").asc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = stats.where(F.col("doc_freq") >= min_df).withColumn("rn", F.row_number().over(w))
    kept = ranked.where(F.col("rn") <= vocab_size)
    return kept.withColumn("term_idx", (F.col("rn") - 1).cast("int")).drop("rn")


def with_idf(vocab: DataFrame, n_docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_docs`` and the smoothed ``idf = ln((n_docs + 1) / (doc_freq + 1))``."""
    by = list(by)
    # One row per group on the right: a single row when ungrouped (safe to
    # broadcast), otherwise left to the planner's size check.
    joined = join_groups(vocab, n_docs, by) if by else vocab.crossJoin(F.broadcast(n_docs))
    return joined.withColumn(
        "idf", F.log((F.col("n_docs") + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0)))
    )


def fit_vocabulary(
    tokens: DataFrame, vocab_size: int, min_df: int, by: Sequence[str] = (), n_docs: DataFrame | None = None
) -> DataFrame:
    """Vocabulary with IDF: ``(*by, term, term_idx, corpus_freq, doc_freq, n_docs, idf)``.

    The result holds at most ``vocab_size`` rows per group, which is what makes
    it safe to broadcast when documents are weighted against it.  ``n_docs`` is
    what :func:`document_counts` gives, for callers that have counted already.
    """
    stats = term_statistics(tokens, by)
    vocab = top_terms(stats, vocab_size, min_df, by)
    return with_idf(vocab, document_counts(tokens, by) if n_docs is None else n_docs, by)
