"""Weight documents against a fitted vocabulary: term counts and TF-IDF.

A document's features are three aligned arrays: ``term_idx`` (ascending),
``tf`` (counts) and ``w`` (``tf * idf``, not normalised), plus ``norm2``, the
squared length of ``w``.  They are computed batch by batch against a per-group
vocabulary that every task gets; it holds at most ``vocab_size`` terms per
group, which bounds its size.  No document is shuffled to build its features.

Tokens are looked up in a hash table, so the work per document does not depend
on the size of the vocabulary.  They may come as arrays or joined by spaces, as
:func:`topictree.functions.text.joined_tokens` has them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from topictree.operators.joins import join_groups


def vocabulary_index(vocab: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: ``terms`` and ``idf`` in index order, and ``dim``.  Ungrouped, there is always exactly one row."""
    by = list(by)
    entries = F.array_sort(F.collect_list(F.struct("term_idx", "term", "idf")))
    agg = [
        F.transform(entries, lambda e: e["term"]).alias("terms"),
        F.transform(entries, lambda e: e["idf"]).alias("idf"),
        F.count(F.lit(1)).cast("int").alias("dim"),
    ]
    return vocab.groupBy(*by).agg(*agg) if by else vocab.agg(*agg)


def flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row each value comes from, and the values of all ``lists`` in one array."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def flat_tokens(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """:func:`flat` for lists of tokens, or for texts of tokens joined by single spaces."""
    return flat(tokens if pa.types.is_list(tokens.type) or pa.types.is_large_list(tokens.type) else pc.split_pattern(tokens, " "))


def weigh(
    tokens: pa.Array, groups: np.ndarray, vocabularies: Mapping[int, tuple[list[str], list[float]]], normalize: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, index, count and weight of every term that documents have of their group's vocabulary, in that order.

    A vocabulary is its terms with their IDF; documents of a group without one have no terms.
    """
    row, words = flat_tokens(tokens)
    # Terms are numbered through all vocabularies, so that one sort counts them.
    starts = dict(zip(vocabularies, np.cumsum([0, *[len(terms) for terms, _ in vocabularies.values()]])))
    idf = np.concatenate([[], *[weights for _, weights in vocabularies.values()]])
    number = np.full(len(words), -1)
    for g in np.unique(groups).tolist():
        if g not in vocabularies:
            continue
        terms = pa.array(vocabularies[g][0], words.type)
        whole = (groups == g).all()
        inside = slice(None) if whole else np.flatnonzero(groups[row] == g)
        part = words if whole else words.take(pa.array(inside))
        places = pc.fill_null(pc.index_in(part, value_set=terms), -1).to_numpy(zero_copy_only=False)
        number[inside] = np.where(places < 0, -1, places + starts[g])
    known = number >= 0
    width = len(idf) + 1
    keys, tf = np.unique(row[known] * width + number[known], return_counts=True)
    row, number = keys // width, keys % width
    w = tf * idf[number]
    first = np.array([starts.get(g, 0) for g in groups.tolist()], np.int64)
    index = number - first[row]
    if normalize:
        length = np.sqrt(np.bincount(row, w * w, minlength=len(tokens)))[row]
        w = np.divide(w, length, out=w, where=length > 0)
    return row, index, tf, w


def _weights(vocabularies: Mapping[int, tuple[list[str], list[float]]], normalize: bool) -> Callable[..., Column]:
    """A function of tokens and the place of their vocabulary (null: none) that gives the features."""

    @F.arrow_udf("struct<term_idx: array<int>, tf: array<bigint>, w: array<double>, norm2: double>")
    def features(tokens: pa.Array, group: pa.Array) -> pa.Array:
        groups = pc.fill_null(group, -1).to_numpy(zero_copy_only=False)
        row, index, tf, w = weigh(tokens, groups, vocabularies, normalize)
        norm2 = np.bincount(row, w * w, minlength=len(tokens))
        ends = pa.array(np.searchsorted(row, np.arange(len(tokens) + 1)), pa.int32())
        columns = [(index, pa.int32()), (tf, pa.int64()), (w, pa.float64())]
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, kind)) for values, kind in columns]
        return pa.StructArray.from_arrays([*lists, pa.array(norm2, pa.float64())], ["term_idx", "tf", "w", "norm2"])

    return features


def featurize(
    tokens: DataFrame,
    index: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    tokens_col: str = "filtered",
    normalize: bool = False,
) -> DataFrame:
    """Add sparse features to every row of ``tokens``.

    Returns ``(*by, *keep, dim, terms, idf, term_idx, tf, w, norm2)``, where
    ``terms`` and ``idf`` are the group's vocabulary in index order.  Rows whose
    group has no vocabulary, or that hold no vocabulary term, keep an empty
    vector (the origin).  With ``normalize`` the weights are scaled to unit
    length; the zero vector stays zero.
    """
    by, keep = list(by), [c for c in keep if c not in by]
    # At most a few hundred terms per group, which every task needs.
    groups = index.select(*by, "dim", "terms", "idf")
    rows = groups.collect()
    schema = StructType([StructField("_group", IntegerType()), *groups.schema.fields])
    numbered = tokens.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    if by:
        joined = join_groups(tokens, numbered, by, "left", broadcast_right=True)
    else:
        # Ungrouped, the index is a single row (the whole vocabulary in one array).
        joined = tokens.crossJoin(F.broadcast(numbered))
    weights = _weights({i: (r.terms, r.idf) for i, r in enumerate(rows)}, normalize)
    carry = [*by, *keep, F.coalesce("dim", F.lit(0)).alias("dim"), "terms", "idf"]
    weighed = joined.select(*carry, weights(F.col(tokens_col), F.col("_group")).alias("_features"))
    return weighed.select(*by, *keep, "dim", "terms", "idf", "_features.*")


def feature_rows(features: DataFrame, keep: Sequence[str], empty_row: bool = False) -> DataFrame:
    """One row per (document, term it holds): ``(*keep, term, tf, idf, tfidf)``.

    With ``empty_row`` a document holding no vocabulary term still gets one row,
    with term null and zero weights.
    """
    keep = list(keep)
    entries = F.arrays_zip(
        F.transform("term_idx", lambda i: F.element_at("terms", i + 1)).alias("term"),
        F.col("tf").alias("tf"),
        F.transform("term_idx", lambda i: F.element_at("idf", i + 1)).alias("idf"),
        F.col("w").alias("tfidf"),
    )
    if empty_row:
        blank = F.array(
            F.struct(
                F.lit(None).cast("string").alias("term"),
                F.lit(0).cast("bigint").alias("tf"),
                F.lit(0.0).alias("idf"),
                F.lit(0.0).alias("tfidf"),
            )
        )
        entries = F.when(F.size("term_idx") > 0, entries).otherwise(blank)
    out = features.select(*keep, F.explode(entries).alias("e"))
    return out.select(*keep, "e.term", "e.tf", "e.idf", "e.tfidf")
