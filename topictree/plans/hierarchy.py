"""The two-level topic tree.

Level 1 fits one vocabulary (200 terms found in at least 10 documents) and IDF
over the whole corpus and splits it into ``k=5`` clusters.  Level 2 starts again
from the tokens *inside each cluster*: it refits the vocabulary (150 terms, at
least 5 documents) and IDF on that cluster's documents alone, so words the
whole cluster shares lose their weight, and splits each cluster into ``k=3``
subclusters.  All parents are refitted and clustered in the same Spark jobs.

The fitted model is small: per node a vocabulary with IDF and a few centroids.
It lives on the driver, is broadcast when documents are scored, and is saved
next to the centroids so that a reloaded model can place new documents.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.operators.features import featurize, vocabulary_index, weigh
from topictree.operators.kmeans import GroupedKMeans, assign, centers_frame, nearest
from topictree.operators.terms import fit_vocabulary
from topictree.session import cut_lineage

ROOT = -1
# What clustering needs of a document's features.
VECTOR = ("term_idx", "w", "norm2")
VOCAB_SCHEMA = "node int, term string, term_idx int, corpus_freq bigint, doc_freq bigint, n_docs bigint, idf double"
# The tables of a saved model.
SAVED_SCHEMAS = {
    "level1/centroids": "cluster_id int, term_idx int, term string, weight double",
    "level1/vocabulary": VOCAB_SCHEMA.removeprefix("node int, "),
    "level2/centroids": "cluster_id int, subcluster_id int, term_idx int, term string, weight double",
    "level2/vocabulary": VOCAB_SCHEMA.replace("node", "cluster_id", 1),
}


@dataclass(frozen=True)
class LevelSettings:
    """Feature space and clustering settings of one level."""

    vocab_size: int
    min_df: int
    k: int
    max_iter: int = 50
    tol: float = 1e-4


LEVEL1 = LevelSettings(vocab_size=200, min_df=10, k=5)
LEVEL2 = LevelSettings(vocab_size=150, min_df=5, k=3)


@dataclass
class HierarchyModel:
    """Vocabularies, IDF and centroids of both levels.

    ``vocab1``/``vocab2`` are rows of :data:`VOCAB_SCHEMA` (level 1 uses node
    ``-1``; level 2 uses the parent cluster id); ``centers1``/``centers2`` map a
    node to its ``k x dim`` centroid matrix.
    """

    vocab1: list[tuple]
    centers1: dict[int, np.ndarray]
    vocab2: list[tuple]
    centers2: dict[int, np.ndarray]
    level1: LevelSettings = LEVEL1
    level2: LevelSettings = LEVEL2
    normalize: bool = False
    rounds: dict[str, dict[int, int]] = field(default_factory=dict)

    # -- model tables ----------------------------------------------------

    def vocabulary(self, spark: SparkSession, level: int) -> DataFrame:
        return spark.createDataFrame(self.vocab1 if level == 1 else self.vocab2, VOCAB_SCHEMA)

    def terms(self, level: int) -> dict[int, list[str]]:
        rows = self.vocab1 if level == 1 else self.vocab2
        out: dict[int, list[tuple[int, str]]] = {}
        for node, term, idx, *_ in rows:
            out.setdefault(node, []).append((idx, term))
        return {n: [t for _, t in sorted(v)] for n, v in out.items()}

    def centroids(self, spark: SparkSession, level: int) -> DataFrame:
        """``(node, cluster, term_idx, term, weight)``: every coordinate, zeros included."""
        centers = self.centers1 if level == 1 else self.centers2
        names = self.terms(level)
        rows = []
        for node, matrix in sorted(centers.items()):
            for j, row in enumerate(np.asarray(matrix)):
                for t, v in enumerate(row):
                    rows.append((int(node), j, t, names[node][t], float(v)))
        return spark.createDataFrame(rows, "node int, cluster int, term_idx int, term string, weight double")

    # -- scoring ---------------------------------------------------------

    def index(self, spark: SparkSession, level: int) -> DataFrame:
        """The vocabulary index of one level, as :func:`vocabulary_index` builds it."""
        vocab = self.vocabulary(spark, level)
        if level == 1:
            return vocabulary_index(vocab.drop("node"))
        return vocabulary_index(vocab, ["node"])

    def assign_level1(self, tokens: DataFrame, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
        """Place documents among the level-1 clusters.

        ``tokens`` needs ``id_col`` and ``filtered``.  Returns ``(id, *keep,
        filtered, cluster_id, distance)`` with the squared distance to the
        nearest centroid; new documents change no IDF.
        """
        keep = [c for c in keep if c not in (id_col, "filtered")]
        return self._placed(tokens, [id_col, *keep, "filtered"], 1)

    def assign(self, tokens: DataFrame, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
        """Place documents in the tree with the saved vocabularies, IDF and centroids.

        ``tokens`` needs ``id_col`` and ``filtered``.  Returns ``(id, *keep,
        cluster_id, distance, subcluster_id, sub_distance)``; ``keep`` may name
        ``filtered`` to carry the tokens along.  Both levels are scored in one
        pass over the documents.
        """
        return self._placed(tokens, [id_col, *[c for c in keep if c != id_col]], 2)

    def level2_features(self, level1: DataFrame, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
        """Weight level-1 assigned documents in their own cluster's feature space.

        ``level1`` needs ``id_col``, ``filtered`` and ``cluster_id``.  Returns
        :func:`featurize` output with ``node`` the parent cluster.
        """
        spark = level1.sparkSession
        keep = [c for c in keep if c not in (id_col, "node")]
        parents = level1.withColumnRenamed("cluster_id", "node")
        return featurize(parents, self.index(spark, 2), by=["node"], keep=[id_col, *keep], normalize=self.normalize)

    def _placed(self, tokens: DataFrame, keep: list[str], levels: int) -> DataFrame:
        """``keep`` and the place of each document on the first ``levels`` levels.

        The tokens go to Python once, whatever the number of levels.
        """
        vocabularies = [self._weights(level) for level in (1, 2)[:levels]]
        centers, normalize = [self.centers1, self.centers2], self.normalize
        names = ["cluster_id", "distance", "subcluster_id", "sub_distance"][: 2 * levels]
        kinds = ["int", "double"] * levels

        @F.arrow_udf(f"struct<{', '.join(f'{name}: {kind}' for name, kind in zip(names, kinds))}>")
        def place(filtered: pa.Array) -> pa.Array:
            nodes, columns = np.full(len(filtered), ROOT), []
            for vocabulary, around in zip(vocabularies, centers):
                row, index, _, w = weigh(filtered, nodes, vocabulary, normalize)
                nodes, distance = nearest(nodes, row, index, w, around)
                columns += [pa.array(nodes, mask=nodes < 0), pa.array(distance, mask=nodes < 0)]
            return pa.StructArray.from_arrays(columns, names)

        return tokens.select(*keep, place("filtered").alias("_place")).select(*keep, "_place.*")

    def _weights(self, level: int) -> dict[int, tuple[list[str], list[float]]]:
        """Each node's terms in index order, with their IDF."""
        out: dict[int, tuple[list[str], list[float]]] = {}
        for node, term, _, _, _, _, idf in sorted(self.vocab1 if level == 1 else self.vocab2, key=lambda r: r[2]):
            terms, weights = out.setdefault(node, ([], []))
            terms.append(term)
            weights.append(idf)
        return out

    # -- persistence -----------------------------------------------------

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Write both levels under ``path``.

        An existing model at ``path`` is replaced only with ``overwrite``;
        otherwise the write fails.  Level-2 tables are partitioned by parent, so
        reading one parent reads only its own files, and a replaced model
        leaves no parent of the earlier one behind.
        """
        mode = "overwrite" if overwrite else "errorifexists"
        c1 = self.centroids(spark, 1).drop("node").withColumnRenamed("cluster", "cluster_id")
        c1.write.mode(mode).parquet(f"{path}/level1/centroids")
        self.vocabulary(spark, 1).drop("node").write.mode(mode).parquet(f"{path}/level1/vocabulary")
        c2 = (
            self.centroids(spark, 2)
            .withColumnRenamed("cluster", "subcluster_id")
            .withColumnRenamed("node", "cluster_id")
        )
        c2.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("cluster_id").parquet(
            f"{path}/level2/centroids"
        )
        v2 = self.vocabulary(spark, 2).withColumnRenamed("node", "cluster_id")
        v2.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("cluster_id").parquet(
            f"{path}/level2/vocabulary"
        )
        shapes = {
            "level1": asdict(self.level1),
            "level2": asdict(self.level2),
            "normalize": self.normalize,
            "k1": {str(n): int(np.asarray(c).shape[0]) for n, c in self.centers1.items()},
            "k2": {str(n): int(np.asarray(c).shape[0]) for n, c in self.centers2.items()},
        }
        settings = spark.createDataFrame([(json.dumps(shapes, sort_keys=True),)], "settings string")
        settings.write.mode(mode).json(f"{path}/settings")

    @staticmethod
    def load(spark: SparkSession, path: str) -> HierarchyModel:
        """Read a model written by :meth:`save`."""
        settings = json.loads(spark.read.json(f"{path}/settings").first().settings)

        def vocab(p: str, node_col: str | None) -> list[tuple]:
            df = saved_table(spark, path, p)
            node = F.col(node_col) if node_col else F.lit(ROOT)
            rows = df.select(
                node.cast("int").alias("node"), "term", "term_idx", "corpus_freq", "doc_freq", "n_docs", "idf"
            ).collect()
            return [tuple(r) for r in rows]

        def centers(p: str, node_col: str | None, cluster_col: str, shapes: dict, dims: dict) -> dict:
            out = {int(n): np.zeros((k, dims.get(int(n), 0))) for n, k in shapes.items()}
            df = saved_table(spark, path, p)
            node = F.col(node_col) if node_col else F.lit(ROOT)
            for r in df.select(node.cast("int").alias("node"), cluster_col, "term_idx", "weight").collect():
                out[r.node][r[cluster_col], r.term_idx] = r.weight
            return out

        v1 = vocab("level1/vocabulary", None)
        v2 = vocab("level2/vocabulary", "cluster_id")
        d1 = {ROOT: sum(1 for r in v1)}
        d2: dict[int, int] = {}
        for r in v2:
            d2[r[0]] = d2.get(r[0], 0) + 1
        return HierarchyModel(
            vocab1=v1,
            centers1=centers("level1/centroids", None, "cluster_id", settings["k1"], d1),
            vocab2=v2,
            centers2=centers("level2/centroids", "cluster_id", "subcluster_id", settings["k2"], d2),
            level1=LevelSettings(**settings["level1"]),
            level2=LevelSettings(**settings["level2"]),
            normalize=settings["normalize"],
        )


def saved_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the model saved at ``path``, one of :data:`SAVED_SCHEMAS`.

    A level without any term has no files to take the schema from, so it is given.
    """
    return spark.read.schema(SAVED_SCHEMAS[name]).parquet(f"{path}/{name}")


def _collect_vocab(vocab: DataFrame, node: F.Column) -> list[tuple]:
    rows = vocab.select(
        node.cast("int").alias("node"), "term", "term_idx", "corpus_freq", "doc_freq", "n_docs", "idf"
    ).collect()
    return [tuple(r) for r in rows]


def _dims(vocab_rows: list[tuple], nodes: Sequence[int]) -> dict[int, int]:
    dims = {int(n): 0 for n in nodes}
    for r in vocab_rows:
        dims[r[0]] = dims.get(r[0], 0) + 1
    return dims


def fit_hierarchy(
    tokens: DataFrame,
    id_col: str,
    keep: Sequence[str] = (),
    level1: LevelSettings = LEVEL1,
    level2: LevelSettings = LEVEL2,
    normalize: bool = False,
    seed: int = 1,
) -> tuple[HierarchyModel, DataFrame]:
    """Fit the two-level tree on a token table (``id_col`` and ``filtered``).

    Returns the model and one row per document: ``(id, *keep, filtered,
    cluster_id, distance, subcluster_id, sub_distance)``.  The tokens are
    checkpointed once; each level then weights them in its own feature space and
    keeps only the weights for its k-means rounds.  The places of the documents are
    worked out from the tokens when they are read.
    """
    spark = tokens.sparkSession
    keep = [c for c in keep if c not in (id_col, "filtered")]
    docs = cut_lineage(tokens.select(id_col, *keep, "filtered"))
    model = HierarchyModel([], {}, [], {}, level1, level2, normalize)

    # Level 1: one feature space over the whole corpus.
    model.vocab1 = _collect_vocab(fit_vocabulary(docs, level1.vocab_size, level1.min_df), F.lit(ROOT))
    f1 = featurize(docs, model.index(spark, 1), keep=[id_col], normalize=normalize)
    f1 = cut_lineage(f1.select(id_col, F.lit(ROOT).alias("node"), *VECTOR))
    km1 = GroupedKMeans(level1.k, level1.max_iter, level1.tol, seed=seed, id_col=id_col)
    fit1 = km1.fit(f1, _dims(model.vocab1, [ROOT]))
    model.centers1 = fit1.centers

    # Level 2: refit vocabulary and IDF inside every level-1 cluster.
    placed = assign(f1, centers_frame(spark, fit1.centers), "node").groupBy(F.col("cluster").alias("node"))
    sizes = [(r.node, r["count"]) for r in placed.count().collect()]
    n_docs = spark.createDataFrame(sizes, "node int, n_docs bigint")
    parents = model.assign_level1(docs, id_col)
    by_parent = parents.select(F.col("cluster_id").alias("node"), "filtered")
    model.vocab2 = _collect_vocab(
        fit_vocabulary(by_parent, level2.vocab_size, level2.min_df, ["node"], n_docs), F.col("node")
    )
    f2 = model.level2_features(parents, id_col).select("node", id_col, *VECTOR)
    km2 = GroupedKMeans(level2.k, level2.max_iter, level2.tol, seed=seed + 1, id_col=id_col)
    fit2 = km2.fit(f2, _dims(model.vocab2, [node for node, _ in sizes]))
    model.centers2 = fit2.centers

    model.rounds = {"level1": fit1.rounds, "level2": fit2.rounds}
    return model, model.assign(docs, id_col, [*keep, "filtered"])


def register_views(assignments: DataFrame, id_col: str, parents: Sequence[int]) -> list[str]:
    """Expose assignments to SQL as ``firstLevelTable`` and ``secondLevelTable_<i>``.

    Each view has ``(id, prediction)``; the second-level views hold one parent's
    documents each.  Returns the view names.
    """
    first = assignments.select(id_col, F.col("cluster_id").alias("prediction"))
    first.createOrReplaceTempView("firstLevelTable")
    names = ["firstLevelTable"]
    for i in sorted(parents):
        view = f"secondLevelTable_{int(i)}"
        assignments.where(F.col("cluster_id") == int(i)).select(
            id_col, F.col("subcluster_id").alias("prediction")
        ).createOrReplaceTempView(view)
        names.append(view)
    return names
