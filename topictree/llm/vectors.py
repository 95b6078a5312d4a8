"""Columns of vectors as arrays in tasks, and joins with tables that are mostly small."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables of at most so many rows are sent to every task.
BROADCAST_ROWS = 100_000


def is_whole(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> tuple[int, int]:
    """The length that most vectors have, the least among equals, and how many have it."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    found = lengths.orderBy(F.desc("n"), "length").first()
    return tuple(found) if found else (0, 0)


def stacked(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def with_small(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table`` where all of ``on`` are the same, nulls included.

    ``table`` has one row per key.  It is broadcast if it is small; a larger one is joined
    by a shuffle, in which Spark splits keys with many rows.
    """
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    keys = {c: f"_{c}" for c in on}
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
    return rows.join(table.withColumnsRenamed(keys), same, "left").drop(*keys.values())
