"""Joins on group keys where a null key is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast_right: bool = False
) -> DataFrame:
    """Equi-join on ``keys`` with null matching null; the key columns of ``left`` are kept.

    Spark plans a null-safe equality as an ordinary hash or broadcast join key.
    ``broadcast_right`` is for right sides whose size a parameter bounds.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])
