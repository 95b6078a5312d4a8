"""Topic terms and five-word topic labels, for a whole corpus or per group.

A label reads the most frequent terms of a set of documents (100 terms found in
at least 5 documents) and keeps the five *rarest* of them: ranked by IDF
descending, which is document frequency ascending.  Ties keep vocabulary order
(higher total frequency first, then the term).  Each term is written with one
space before it, so a label starts with a space and an empty-token term shows
as a double space; a group without eligible terms gets ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictree.operators.joins import join_groups
from topictree.operators.terms import document_counts, fit_vocabulary

LABEL_VOCAB_SIZE = 100
LABEL_MIN_DF = 5
LABEL_TERMS = 5


def topic_term_weights(
    tokens: DataFrame, by: Sequence[str] = (), vocab_size: int = LABEL_VOCAB_SIZE, min_df: int = LABEL_MIN_DF
) -> DataFrame:
    """``(*by, term, term_idx, corpus_freq, doc_freq, n_docs, idf)``: a group's
    topic vocabulary paired with its IDF."""
    return fit_vocabulary(tokens, vocab_size, min_df, by)


def rank_topic_terms(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (from 1): rarest first, ties in vocabulary order."""
    by = list(by)
    order = [F.col("doc_freq").asc(), F.col("corpus_freq").desc(), F.col("term").asc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return weights.withColumn("rank", F.row_number().over(w).cast("int"))


def _join_label(ranked: DataFrame, by: list[str], n_terms: int) -> DataFrame:
    top = ranked.where(F.col("rank") <= n_terms)
    agg = [
        F.concat_ws(
            "",
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "term"))),
                lambda e: F.concat(F.lit(" "), e["term"]),
            ),
        ).alias("label"),
        F.count(F.lit(1)).cast("int").alias("n_terms"),
    ]
    return top.groupBy(*by).agg(*agg) if by else top.agg(*agg)


def topic_labels(
    tokens: DataFrame,
    by: Sequence[str] = (),
    n_terms: int = LABEL_TERMS,
    vocab_size: int = LABEL_VOCAB_SIZE,
    min_df: int = LABEL_MIN_DF,
) -> DataFrame:
    """``(*by, n_docs, label, n_terms)``: one row per group that has documents.

    Every group is labelled from its own documents alone: its own vocabulary,
    document frequencies and IDF.
    """
    by = list(by)
    ranked = rank_topic_terms(topic_term_weights(tokens, by, vocab_size, min_df), by)
    labels = _join_label(ranked, by, n_terms)
    counts = document_counts(tokens, by)
    if not by:
        # Both sides are global aggregates of exactly one row.
        out = counts.crossJoin(F.broadcast(labels))
        return out.select(
            "n_docs",
            F.coalesce("label", F.lit("")).alias("label"),
            F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        )
    out = join_groups(counts, labels, by, "left")
    return out.select(
        *by,
        "n_docs",
        F.coalesce("label", F.lit("")).alias("label"),
        F.coalesce("n_terms", F.lit(0)).cast("int").alias("n_terms"),
    )
