"""Silhouette of a clustering under squared Euclidean distance, without pairs.

For squared Euclidean distance the mean distance from a point ``x`` to the
members of a cluster ``C`` needs only the cluster's size, mean and mean squared
length::

    mean_{y in C} |x - y|^2 = |x|^2 - 2 x . mean(C) + mean_{y in C} |y|^2

So one aggregation gives every cluster's statistics (``nodes x k x dim``
numbers), they are broadcast, and each document's silhouette is computed in its
own row: ``a`` is the mean distance to the rest of its cluster, ``b`` the
smallest mean distance to another cluster of its node, and ``s = (b - a) /
max(a, b)``.  Members of a singleton cluster, or of a node with one cluster,
score 0.  This is the silhouette Spark's ``ClusteringEvaluator`` reports for
``squaredEuclidean``, exact and linear in the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictree.operators.kmeans import SUM_TYPE, squared_distance


def cluster_statistics(assigned: DataFrame, dims: dict[int, int], node_col: str = "node") -> DataFrame:
    """One row per node: the means, mean squared lengths and sizes of its clusters.

    ``assigned`` needs ``node_col``, ``cluster``, ``term_idx``, ``w`` and ``norm2``.
    The result has ``centers`` (k x dim means), ``cnorm2`` (mean |y|^2) and ``sizes``.
    """
    spark = assigned.sparkSession
    coords = F.concat(
        F.arrays_zip(F.col("term_idx").alias("i"), F.col("w").alias("v")),
        F.array(F.struct(F.lit(-1).alias("i"), F.lit(0.0).alias("v"))),
    )
    sums = (
        assigned.select(node_col, "cluster", "norm2", F.explode(coords).alias("e"))
        .groupBy(node_col, "cluster", F.col("e.i").alias("i"))
        .agg(
            F.sum(F.col("e.v").cast(SUM_TYPE)).alias("s"),
            F.sum(F.when(F.col("e.i") == -1, F.col("norm2").cast(SUM_TYPE))).alias("sq"),
            F.count(F.when(F.col("e.i") == -1, 1)).alias("n"),
        )
        .collect()
    )
    sizes: dict[tuple[int, int], int] = {}
    sq: dict[tuple[int, int], float] = {}
    for r in sums:
        if r.i == -1:
            sizes[(int(r[node_col]), int(r.cluster))] = int(r.n)
            sq[(int(r[node_col]), int(r.cluster))] = float(r.sq or 0.0)
    rows = []
    for node in sorted({n for n, _ in sizes}):
        k = max(c for n, c in sizes if n == node) + 1
        dim = dims.get(node, 0)
        means = np.zeros((k, dim))
        n = np.array([sizes.get((node, j), 0) for j in range(k)], dtype=float)
        for r in sums:
            if int(r[node_col]) == node and r.i != -1 and n[int(r.cluster)] > 0:
                means[int(r.cluster), int(r.i)] = float(r.s) / n[int(r.cluster)]
        msq = [float(sq.get((node, j), 0.0) / n[j]) if n[j] > 0 else 0.0 for j in range(k)]
        rows.append((node, [[float(v) for v in m] for m in means], msq, [int(v) for v in n]))
    schema = f"{node_col} int, centers array<array<double>>, cnorm2 array<double>, sizes array<bigint>"
    return spark.createDataFrame(rows, schema)


def silhouettes(assigned: DataFrame, dims: dict[int, int], node_col: str = "node") -> DataFrame:
    """Add ``silhouette`` to every assigned document."""
    stats = cluster_statistics(assigned, dims, node_col)
    joined = assigned.join(F.broadcast(stats), node_col, "left")
    k = F.size("centers")
    mean_d = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda j: squared_distance(F.element_at("centers", j + 1), F.element_at("cnorm2", j + 1)),
    )
    with_d = joined.withColumn("_d", mean_d)
    own = F.col("cluster")
    n_own = F.element_at("sizes", own + 1)
    a = F.element_at("_d", own + 1) * n_own / (n_own - 1)
    others = F.filter(
        F.sequence(F.lit(0), k - 1),
        lambda j: (j != own) & (F.element_at("sizes", j + 1) > 0),
    )
    b = F.array_min(F.transform(others, lambda j: F.element_at("_d", j + 1)))
    s = F.when((n_own <= 1) | (F.size(others) == 0), F.lit(0.0)).when(
        F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)
    ).otherwise(F.lit(0.0))
    return with_d.withColumn("silhouette", s).drop("_d", "centers", "cnorm2", "sizes")
