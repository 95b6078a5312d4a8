"""Document co-occurrence of vocabulary terms, as partial Gram matrices.

Each task turns its documents into a binary ``documents x vocabulary`` matrix
and adds ``X^T X`` into one ``dim x dim`` count matrix; only that matrix leaves
the task.  The per-task output is bounded by the vocabulary size, not by the
documents, so no pair list is ever built per document, and a final sum per
pair merges the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "a int, b int, n long"


def _partial_gram(dim: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((dim, dim), dtype=np.int64)
        for batch in batches:
            rows = [r for r in batch["term_idx"] if len(r) > 1]
            lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=len(rows))
            if not rows:
                continue
            x = np.zeros((len(rows), dim), dtype=np.float32)
            row_ids = np.repeat(np.arange(len(rows)), lengths)
            cols = np.concatenate([np.asarray(r, dtype=np.int64) for r in rows if len(r)])
            x[row_ids, cols] = 1.0
            # Counts are at most the batch size, exact in float32 up to 2**24.
            gram += np.rint(x.T @ x).astype(np.int64)
        a, b = np.nonzero(np.triu(gram, k=1))
        if len(a):
            yield pd.DataFrame({"a": a.astype(np.int32), "b": b.astype(np.int32), "n": gram[a, b]})

    return run


def cooccurrence(features: DataFrame, dim: int, term_idx_col: str = "term_idx") -> DataFrame:
    """``(a, b, n)``: for every pair of term indexes ``a < b``, the documents holding both.

    ``features`` has one row per document with the sorted distinct indexes of
    the vocabulary terms it holds.
    """
    if dim <= 0:
        return features.sparkSession.createDataFrame([], PAIR_SCHEMA)
    docs = features.select(F.col(term_idx_col).alias("term_idx"))
    partial = docs.mapInPandas(_partial_gram(dim), PAIR_SCHEMA)
    return partial.groupBy("a", "b").agg(F.sum("n").cast("long").alias("n"))
