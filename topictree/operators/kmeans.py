"""Grouped k-means over sparse TF-IDF features.

Every document row carries a ``node`` (the feature space it belongs to), sparse
features ``term_idx``/``w``/``norm2`` and an id.  All nodes are clustered
independently but advance together, so level 2 of a topic tree costs one Spark
job per round, not one per parent.

* Seeding is scalable k-means++ ("k-means||", Bahmani et al., 2012): a few
  passes that each sample about ``2k`` candidates per node in proportion to
  their squared distance, then a weighted k-means++ over those few candidates.
  Random draws come from a hash of (seed, round, node, document id), so the
  result does not depend on partitioning or row order.
* Each Lloyd round sends the centroids (``k x dim`` doubles per node, a size
  fixed by the parameters) to every task, which assigns its documents and sums
  their coordinates per (node, cluster, term).  The documents are packed into
  blocks once, so a round reads plain arrays.  Sums are whole numbers of a tiny
  unit, so the new centroids are the same whatever order the rows arrive in.
  Only the centroids come back to the driver.
* A node stops when no centroid moves more than ``tol`` or after ``max_iter``
  rounds; an emptied cluster keeps its centroid.  A node without vocabulary has
  one centroid, the origin; fewer distinct points than ``k`` give fewer
  centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.operators.features import flat

SUM_TYPE = "decimal(38,18)"
HASH_RANGE = 1 << 52
# Fractions of a coordinate are summed in this unit; a block of documents stays exact in doubles.
FRACTIONS = 1 << 36


@dataclass
class KMeansFit:
    """Fitted centroids per node, as dense arrays over that node's vocabulary."""

    centers: dict[int, np.ndarray]
    rounds: dict[int, int] = field(default_factory=dict)

    def frame(self, spark: SparkSession, node_col: str = "node") -> DataFrame:
        return centers_frame(spark, self.centers, node_col)


def centers_frame(spark: SparkSession, centers: Mapping[int, np.ndarray], node_col: str = "node") -> DataFrame:
    """One row per node: ``centers`` (k x dim) and their squared norms ``cnorm2``."""
    rows = []
    for node, c in sorted(centers.items()):
        c = np.asarray(c, dtype=float)
        rows.append((int(node), [[float(v) for v in row] for row in c], [float(row @ row) for row in c]))
    schema = f"{node_col} int, centers array<array<double>>, cnorm2 array<double>"
    return spark.createDataFrame(rows, schema)


def uniform(seed: int, step: int, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) from a hash of the seed, the step and the keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(step)), *cols)
    return (F.pmod(h, F.lit(HASH_RANGE)).cast("double") + F.lit(0.5)) / F.lit(float(HASH_RANGE))


def squared_distance(center: Column, cnorm2: Column) -> Column:
    """Squared Euclidean distance from the row's sparse vector to a dense centre.

    ``|x - c|^2 = |c|^2 + sum_i w_i (w_i - 2 c_i)`` over the row's non-zero terms,
    clamped at 0 against rounding.
    """
    n = F.size("term_idx")
    partial = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(
            i <= n,
            F.element_at("w", i) * (F.element_at("w", i) - F.lit(2.0) * F.element_at(center, F.element_at("term_idx", i) + 1)),
        ).otherwise(F.lit(0.0)),
    )
    return F.greatest(F.lit(0.0), cnorm2 + partial)


def distances(row: np.ndarray, idx: np.ndarray, w: np.ndarray, n: int, centers: np.ndarray) -> Iterator[np.ndarray]:
    """The squared distances of ``n`` sparse vectors to each centre in turn, as :func:`squared_distance` has them."""
    for center in centers:
        yield np.maximum(0.0, float(center @ center) + np.bincount(row, w * (w - 2.0 * center[idx]), minlength=n))


def nearest(
    nodes: np.ndarray, row: np.ndarray, idx: np.ndarray, w: np.ndarray, centers: Mapping[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of its node's centres for each vector, and the distance; ties go to the smaller id.

    Vectors of a node without centres get -1.
    """
    cluster, distance = np.full(len(nodes), -1, np.int32), np.full(len(nodes), np.inf)
    for node in np.unique(nodes).tolist():
        if node not in centers:
            continue
        inside = nodes == node
        if inside.all():
            part = row, idx, w
        else:
            held = inside[row]
            part = (np.cumsum(inside) - 1)[row[held]], idx[held], w[held]
        best, found = np.full(inside.sum(), np.inf), np.zeros(inside.sum(), np.int32)
        for j, d in enumerate(distances(*part, len(best), centers[node])):
            found[d < best] = j
            best = np.minimum(best, d)
        cluster[inside], distance[inside] = found, best
    return cluster, distance


def _sparse(term_idx: pa.Array, w: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, idx = flat(term_idx)
    return row, idx.to_numpy(zero_copy_only=False).astype(np.int64), w.flatten().to_numpy(zero_copy_only=False)


def assign(features: DataFrame, centers: DataFrame, node_col: str = "node") -> DataFrame:
    """Add ``cluster`` and ``distance`` (squared) to every feature row.

    ``centers`` has one row per node and goes to every task: its size is
    ``nodes x k x dim`` doubles, fixed by the clustering parameters.
    """
    rows = centers.select(node_col, "centers").collect()
    return _assign_to(features, {r[0]: np.array(r[1], dtype=float) for r in rows}, node_col)


def _assign_to(features: DataFrame, centers: Mapping[int, np.ndarray], node_col: str) -> DataFrame:
    @F.arrow_udf("struct<cluster: int, distance: double>")
    def best(node: pa.Array, term_idx: pa.Array, w: pa.Array) -> pa.Array:
        nodes = pc.cast(node, pa.float64()).to_numpy(zero_copy_only=False)
        cluster, distance = nearest(nodes, *_sparse(term_idx, w), centers)
        none = cluster < 0
        return pa.StructArray.from_arrays([pa.array(cluster, mask=none), pa.array(distance, mask=none)], ["cluster", "distance"])

    kept = [F.col(c) for c in features.columns if c not in ("cluster", "distance")]
    return features.select(*kept, best(node_col, "term_idx", "w").alias("_best")).select(*kept, "_best.*")


def _packed(features: DataFrame, node_col: str) -> DataFrame:
    """Blocks of documents: the node of each, and row, term and weight of each coordinate."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch[node_col].to_numpy(zero_copy_only=False).astype(np.int32)
            row, idx, w = _sparse(batch["term_idx"], batch["w"])
            parts = nodes, row.astype(np.int32), idx.astype(np.int32), w
            yield pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in zip(_BLOCK, parts)})

    return features.select(node_col, "term_idx", "w").mapInArrow(pack, ", ".join(f"{name} binary" for name in _BLOCK))


_BLOCK = {"nodes": np.int32, "row": np.int32, "idx": np.int32, "w": np.float64}


def _sums(blocks: DataFrame, centers: Mapping[int, np.ndarray]) -> DataFrame:
    """``(node, place, whole, fraction)``: the summed coordinates of the documents nearest to each centre.

    ``place`` counts through the matrix of centres, which has one more column for the number of documents.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {node: np.zeros((2, c.shape[0] * (c.shape[1] + 1)), np.int64) for node, c in centers.items()}
        for batch in batches:
            for block in zip(*[batch[name] for name in _BLOCK]):
                nodes, row, idx, w = [np.frombuffer(b.as_buffer(), kind) for b, kind in zip(block, _BLOCK.values())]
                cluster, _ = nearest(nodes, row, idx, w, centers)
                whole = np.floor(w)
                fraction = np.rint((w - whole) * FRACTIONS)
                for node, total in totals.items():
                    width = centers[node].shape[1] + 1
                    inside = nodes == node
                    held = inside[row]
                    places = cluster[row[held]] * width + idx[held]
                    for sums, values in zip(total, (whole, fraction)):
                        sums += np.bincount(places, values[held], minlength=len(sums)).astype(np.int64)
                    total[0] += np.bincount(cluster[inside] * width + width - 1, minlength=total.shape[1])
        for node, total in totals.items():
            place = np.flatnonzero(total.any(axis=0))
            columns = np.full(len(place), node, np.int32), place.astype(np.int32), *total[:, place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "place", "whole", "fraction"])

    return blocks.mapInArrow(add, "node int, place int, whole long, fraction long")


def _dense(idx, w, dim: int) -> np.ndarray:
    v = np.zeros(dim)
    if idx:
        v[np.asarray(idx, dtype=int)] = np.asarray(w, dtype=float)
    return v


def _node_seed(seed: int, node: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{seed}:{node}".encode()).digest()[:8], "little")


def _local_kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, seed: int, rounds: int = 30) -> np.ndarray:
    """Weighted k-means++ and Lloyd on a handful of candidate points."""
    rng = np.random.default_rng(seed)
    m = len(points)
    if m <= k:
        return points.copy()
    first = rng.choice(m, p=weights / weights.sum()) if weights.sum() > 0 else 0
    chosen = [first]
    d2 = ((points - points[first]) ** 2).sum(axis=1)
    while len(chosen) < k:
        p = weights * d2
        if p.sum() <= 0:
            break
        nxt = int(rng.choice(m, p=p / p.sum()))
        chosen.append(nxt)
        d2 = np.minimum(d2, ((points - points[nxt]) ** 2).sum(axis=1))
    centers = points[chosen].copy()
    for _ in range(rounds):
        dist = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        label = dist.argmin(axis=1)
        moved = False
        for j in range(len(centers)):
            mask = label == j
            if weights[mask].sum() > 0:
                new = (points[mask] * weights[mask, None]).sum(axis=0) / weights[mask].sum()
                if not np.allclose(new, centers[j]):
                    moved = True
                centers[j] = new
        if not moved:
            break
    return centers


class GroupedKMeans:
    """K-means fitted independently per node, all nodes in the same passes.

    ``features`` needs ``node_col`` (int), ``id_col``, ``term_idx``, ``w`` and
    ``norm2``; ``dims`` gives each node's vocabulary size and ``k`` its number
    of clusters (one value or one per node).
    """

    def __init__(
        self,
        k: int | Mapping[int, int],
        max_iter: int = 50,
        tol: float = 1e-4,
        seed: int = 1,
        init_steps: int = 2,
        oversampling: float = 2.0,
        node_col: str = "node",
        id_col: str = "file_id",
    ) -> None:
        self.k = k
        self.max_iter = max_iter
        self.tol = tol
        self.seed = seed
        self.init_steps = init_steps
        self.oversampling = oversampling
        self.node_col = node_col
        self.id_col = id_col

    def _k(self, node: int) -> int:
        return int(self.k[node]) if isinstance(self.k, Mapping) else int(self.k)

    # -- seeding ---------------------------------------------------------

    def _collect_vectors(self, df: DataFrame) -> dict[int, list[tuple[tuple, tuple]]]:
        out: dict[int, list[tuple[tuple, tuple]]] = {}
        for r in df.collect():
            out.setdefault(int(r[self.node_col]), []).append((tuple(r.term_idx or ()), tuple(r.w or ())))
        return out

    def _assigned(self, data: DataFrame, cands: dict[int, np.ndarray]) -> DataFrame:
        return _assign_to(data, cands, self.node_col)

    def initial_centers(self, data: DataFrame, dims: Mapping[int, int]) -> dict[int, np.ndarray]:
        """Scalable k-means++ seeding for every node at once."""
        spark = data.sparkSession
        node, key = self.node_col, self.id_col
        nodes = [n for n in dims if dims[n] > 0]
        centers: dict[int, np.ndarray] = {n: np.zeros((1, 0)) for n in dims if dims[n] == 0}
        if not nodes:
            return centers
        active = data.where(F.col(node).isin(nodes))

        firsts = active.groupBy(node).agg(
            F.min_by(F.struct("term_idx", "w"), uniform(self.seed, 0, node, key)).alias("v")
        ).select(node, "v.term_idx", "v.w")
        cand: dict[int, list[np.ndarray]] = {n: [] for n in nodes}
        for n, vecs in self._collect_vectors(firsts).items():
            cand[n] = [_dense(i, w, dims[n]) for i, w in vecs]

        for step in range(1, self.init_steps + 1):
            scored = self._assigned(active, {n: np.array(c) for n, c in cand.items() if c})
            cost = {
                int(r[node]): float(r.cost)
                for r in scored.groupBy(node).agg(F.sum(F.col("distance").cast(SUM_TYPE)).alias("cost")).collect()
            }
            ell = {n: self.oversampling * self._k(n) for n in nodes}
            thresholds = spark.createDataFrame(
                [(n, ell[n] / cost[n]) for n in nodes if cost.get(n, 0.0) > 0], f"{node} int, scale double"
            )
            picked = (
                scored.join(F.broadcast(thresholds), node)
                .where(uniform(self.seed, step, node, key) < F.col("distance") * F.col("scale"))
                .select(node, "term_idx", "w")
            )
            for n, vecs in self._collect_vectors(picked).items():
                cand[n].extend(_dense(i, w, dims[n]) for i, w in vecs)

        # Weight each distinct candidate by the documents nearest to it.
        distinct: dict[int, np.ndarray] = {}
        for n, vecs in cand.items():
            distinct[n] = np.unique(np.array(vecs), axis=0)
        scored = self._assigned(active, distinct)
        weights: dict[int, np.ndarray] = {n: np.zeros(len(distinct[n])) for n in nodes}
        for r in scored.groupBy(node, "cluster").count().collect():
            weights[int(r[node])][int(r.cluster)] = r["count"]

        for n in nodes:
            pts, wts, k = distinct[n], weights[n], self._k(n)
            keep = wts > 0
            pts, wts = pts[keep], wts[keep]
            centers[n] = pts.copy() if len(pts) <= k else _local_kmeans_pp(pts, wts, k, _node_seed(self.seed, n))

        # Too few candidates: add centres by exact D^2 seeding until k, or until
        # every point coincides with a centre.
        for extra in range(max(self._k(n) for n in nodes)):
            short = [n for n in nodes if len(centers[n]) < self._k(n)]
            if not short:
                break
            scored = self._assigned(active.where(F.col(node).isin(short)), {n: centers[n] for n in short})
            score = -F.log(uniform(self.seed, 1000 + extra, node, key)) / F.col("distance")
            more = (
                scored.where(F.col("distance") > 0)
                .groupBy(node)
                .agg(F.min_by(F.struct("term_idx", "w"), score).alias("v"))
                .select(node, "v.term_idx", "v.w")
            )
            found = self._collect_vectors(more)
            if not found:
                break
            for n, vecs in found.items():
                centers[n] = np.vstack([centers[n], _dense(*vecs[0], dims[n])])
        return centers

    # -- Lloyd rounds -----------------------------------------------------

    def _update(self, blocks: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        whole, fraction = (F.sum(F.col(c).cast("decimal(38,0)")) for c in ("whole", "fraction"))
        rows = _sums(blocks, centers).groupBy("node", "place").agg(whole.alias("whole"), fraction.alias("fraction")).collect()
        totals = {n: np.zeros((c.shape[0], c.shape[1] + 1)) for n, c in centers.items()}
        for r in rows:
            totals[r.node].flat[r.place] = (int(r.whole) * FRACTIONS + int(r.fraction)) / FRACTIONS
        new = {}
        for n, total in totals.items():
            sums, counts = total[:, :-1], total[:, -1:]
            new[n] = np.where(counts > 0, sums / np.maximum(counts, 1), centers[n])
        return new

    def fit(self, features: DataFrame, dims: Mapping[int, int]) -> KMeansFit:
        spark = features.sparkSession
        node = self.node_col
        data = features.select(node, self.id_col, "term_idx", "w", "norm2")
        # Every round scans these rows again, in one task per core: starting more
        # of them would take longer than the sums.
        parallelism = spark.sparkContext.defaultParallelism
        few = data.rdd.getNumPartitions() < parallelism
        data = data.repartition(parallelism) if few else data.coalesce(parallelism)
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        blocks = _packed(data.where(F.col(node).isNotNull()), node).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            centers = self.initial_centers(data, dims)
            rounds = {n: 0 for n in centers}
            active = [n for n in centers if centers[n].shape[1] > 0]
            for _ in range(self.max_iter):
                if not active:
                    break
                new = self._update(blocks, {n: centers[n] for n in active})
                still = []
                for n in active:
                    rounds[n] += 1
                    moved = np.sqrt(((new[n] - centers[n]) ** 2).sum(axis=1)).max()
                    centers[n] = new[n]
                    if moved > self.tol:
                        still.append(n)
                active = still
            return KMeansFit(centers=centers, rounds=rounds)
        finally:
            blocks.unpersist()
            data.unpersist()
