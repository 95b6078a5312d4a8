"""Near-duplicate vectors by product quantisation.

Two vectors are linked if their labels are equal and the cosine between them is at least
0.93.  An index, fitted to a bounded sample, keeps the search short:

* Every vector is stored in one coarse list, that of the nearest list centre, and what the
  centre leaves over is coded by subspaces of eight components.
* A vector looks for its links in its own list and in those whose border is near enough.
  A link across a border is missed only if both of its vectors lie further from it than
  ``border`` below, which nearly never happens.
* In a list, a table of distances from the vector to all subspace entries is looked up
  with each stored code.  What codes leave over bounds the error of that distance, so no
  link is lost here.  Vectors that pass are compared exactly.

A large group of near copies gets a list of its own.  All vectors within half the greatest
angle of a link from the centre, the list's core, are linked with each other for certain.
They are counted without being compared, so the work grows with the group, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.similarity import connect
from topictree.llm.vectors import is_whole, stacked, usual_length, with_small
from topictree.session import cut_lineage

COSINE = 0.93
# The greatest angle and the greatest distance of two linked vectors of length 1.
ANGLE = float(np.arccos(COSINE))
REACH = float(np.sqrt(2 - 2 * COSINE))
# The index is fitted to about so many vectors, and has at most so many lists.
SAMPLE = 32_768
MOST_LISTS = 2048
LIST_ROWS = 500
WIDTH = 8
ENTRIES = 256
# Vectors of a list that meet in one task.
BLOCK = 4096
_PAIRS = 1 << 21


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, also where squares of their components overflow."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Greater for nearer centres; differences are half those of the squared distances."""
    return points @ centres.T - (centres * centres).sum(1) / 2


def _fit(points: np.ndarray, centres: np.ndarray, rounds: int) -> np.ndarray:
    """K-means from given centres; unused ones stay."""
    for _ in range(rounds):
        nearest = _nearness(points, centres).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


class Index:
    """List centres and, for each subspace, the entries that code what they leave over."""

    def __init__(self, centres: np.ndarray, entries: np.ndarray):
        self.centres, self.entries = centres, entries
        sizes = np.linalg.norm(centres, axis=1, keepdims=True)
        self.directions = centres / np.where(sizes > 0, sizes, 1)
        self.border = min(REACH / 2, REACH / np.sqrt(centres.shape[1]))

    @classmethod
    def fitted(cls, points: np.ndarray, lists: int) -> Index:
        centres = _fit(points, points[:lists], 8)
        # Centres of one group of near copies become one.
        sizes = np.linalg.norm(centres, axis=1)
        alike = centres @ centres.T >= np.cos(ANGLE / 2) * np.outer(sizes, sizes)
        kept: list[int] = []
        for i in np.argsort(-np.bincount(_nearness(points, centres).argmax(1), minlength=lists), kind="stable"):
            if not alike[i, kept].any():
                kept.append(i)
        centres = _fit(points, centres[np.sort(kept)], 2)
        rest = cls._parts(points - centres[_nearness(points, centres).argmax(1)])
        return cls(centres, np.stack([_fit(part, part[:ENTRIES], 5) for part in rest]))

    @staticmethod
    def _parts(points: np.ndarray) -> np.ndarray:
        """Points cut into subspaces, the last one filled up with zeros: (subspace, point, component)."""
        points = np.pad(points, ((0, 0), (0, -points.shape[1] % WIDTH)))
        return points.reshape(len(points), -1, WIDTH).transpose(1, 0, 2)

    def place(self, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
        """Where points are stored, where they look for links, their codes and what these leave over.

        List i is stored in two places, 2 * i without its core and 2 * i + 1 for the core.
        """
        nearness = _nearness(points, self.centres)
        rows, home = np.arange(len(points)), nearness.argmax(1)
        apart = -2 * _nearness(self.centres[home], self.centres) + (self.centres[home] ** 2).sum(1)[:, None]
        apart = np.sqrt(np.maximum(apart, 0))
        near = nearness[rows, home][:, None] - nearness <= self.border * apart
        near[rows, home] = True
        cosines = points @ self.directions.T
        core = cosines[rows, home] >= np.cos(ANGLE / 2) + 1e-9
        # Only vectors close enough to a core can be linked with any of it.
        asks = np.stack([near, near & (cosines >= np.cos(1.5 * ANGLE) - 1e-9)], 2)
        asks[rows[core], home[core]] = False
        asks = asks.reshape(len(points), -1)
        codes, rest = [], self._parts(points - self.centres[home])
        gaps = np.zeros(len(points))
        for part, entries in zip(rest, self.entries):
            code = _nearness(part, entries).argmax(1)
            codes.append(code.astype(np.uint8))
            gaps += ((part - entries[code]) ** 2).sum(1)
        return 2 * home + core, [np.flatnonzero(a) for a in asks], np.stack(codes, 1), np.sqrt(gaps)

    def links(
        self, place: int, asking: np.ndarray, stored: np.ndarray, codes: np.ndarray, gaps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of linked vectors, as row numbers of ``asking`` and of ``stored``, which lie in one place."""
        step = max(1, _PAIRS // max(1, len(stored)))
        for first in range(0, len(asking), step):
            rest = self._parts(asking[first : first + step] - self.centres[place // 2])
            squares = np.zeros((rest.shape[1], len(stored)))
            for part, entries, code in zip(rest, self.entries, codes.T):
                table = (part * part).sum(1)[:, None] - 2 * _nearness(part, entries)
                squares += table[:, code]
            a, b = np.nonzero(squares <= (REACH + gaps + 1e-6) ** 2)
            for at in range(0, len(a), _PAIRS // 16):
                x, y = a[at : at + _PAIRS // 16] + first, b[at : at + _PAIRS // 16]
                linked = np.einsum("ij,ij->i", asking[x], stored[y]) >= COSINE
                yield x[linked], y[linked]


def _fitted_index(vectors: DataFrame, n: int) -> Index:
    """The index of ``n`` vectors, fitted to a sample by one task."""
    lists = min(n // LIST_ROWS + 1, MOST_LISTS)
    share = min(1.0, SAMPLE / n)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", key=lambda ids: pd.util.hash_array(ids.to_numpy(np.int64)))
        index = Index.fitted(unit(np.stack(rows["vector"]).astype(float)), min(lists, len(rows)))
        return pd.DataFrame({"centres": [index.centres.tobytes()], "entries": [index.entries.tobytes()]})

    sample = sample.select("vec_id", "vector", F.lit(0).alias("all"))
    found = sample.groupBy("all").applyInPandas(fit, "centres binary, entries binary").first()
    if found is None:
        # No id of a small share: any vector will do.
        found = vectors.limit(1).select("vec_id", "vector", F.lit(0).alias("all")).groupBy("all")
        found = found.applyInPandas(fit, "centres binary, entries binary").first()
    width = len(vectors.select("vector").first()[0])
    parts = -(-width // WIDTH)
    return Index(np.frombuffer(found[0]).reshape(-1, width), np.frombuffer(found[1]).reshape(parts, -1, WIDTH))


def _indexed(vectors: DataFrame, index: Index) -> DataFrame:
    """``vectors`` with their place, where they look for links, their code and what it leaves over."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 1024):
                batch = whole.slice(first, 1024)
                home, asks, codes, gaps = index.place(unit(stacked(batch["vector"])))
                asks = pa.array([a.astype(np.int32) for a in asks], pa.list_(pa.int32()))
                codes = pa.array([c.tobytes() for c in codes], pa.binary())
                added = [pa.array(home.astype(np.int32)), asks, codes, pa.array(gaps)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "home", "asks", "code", "gap"])

    kinds = dict(vectors.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("vec_id", "label", "vector"))
    schema += ", home int, asks array<int>, code binary, gap double"
    return vectors.select("vec_id", "label", "vector").mapInArrow(place, schema)


def _meetings(rows: DataFrame) -> DataFrame:
    """Each vector once for every place it is stored in or looks at, with the block of the task.

    Vectors of a place with more than BLOCK of them are dealt into blocks, and every two
    blocks meet in one task.
    """
    places = F.array_union("asks", F.array("home"))
    rows = rows.withColumn("place", F.explode(places))
    rows = rows.withColumn("stored", F.col("place") == F.col("home"))
    rows = rows.withColumn("asking", F.array_contains("asks", F.col("place")))
    large = rows.groupBy("label", "place").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    large = cut_lineage(large.select("label", "place", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    rows = with_small(rows, large, ["label", "place"]).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, all_blocks = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)

    def met(stored_in, asking_in, stored, asking):
        return F.struct(
            stored_in.alias("stored_in"), asking_in.alias("asking_in"), stored.alias("stored"), asking.alias("asking")
        )

    yes, no, zero = F.lit(True), F.lit(False), F.lit(0)
    split = F.concat(
        F.when(F.col("stored"), F.transform(all_blocks, lambda b: met(own, b, yes, no))).otherwise(F.array()),
        F.when(F.col("asking"), F.transform(all_blocks, lambda b: met(b, own, no, yes))).otherwise(F.array()),
    )
    once = F.array(met(zero, zero, F.col("stored"), F.col("asking")))
    cells = F.when(F.col("blocks") == 1, once).otherwise(split)
    kept = [c for c in rows.columns if c not in ("stored", "asking", "blocks")]
    return rows.select(*kept, F.inline(cells))


def _found_links(rows: DataFrame, index: Index) -> DataFrame:
    """The links of vectors outside one core: (vec_id, n, root), ``root`` being a vector they lead to."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asking, stored = (np.flatnonzero(block[c].to_numpy(bool)) for c in ("asking", "stored"))
        ids, home = block["vec_id"].to_numpy(np.int64), block["home"].to_numpy(np.int64)
        counts, roots = np.zeros(len(block), np.int64), ids.copy()
        pairs = []
        if len(asking) and len(stored):
            place = int(block["place"].iloc[0])
            points = unit(np.stack(block["vector"]).astype(float))
            codes = np.frombuffer(b"".join(block["code"].iloc[stored]), np.uint8).reshape(len(stored), -1)
            asks = [a.astype(np.int64) for a in block["asks"]]
            places = 2 * len(index.centres)
            asked = np.concatenate([i * places + a for i, a in enumerate(asks)])
            for x, y in index.links(place, points[asking], points[stored], codes, block["gap"].to_numpy()[stored]):
                x, y = asking[x], stored[y]
                x, y = x[ids[x] != ids[y]], y[ids[x] != ids[y]]
                counts += np.bincount(x, minlength=len(block))
                # The other vector counts the link itself if it looks where this one is stored.
                unasked = ~np.isin(y * places + home[x], asked)
                counts += np.bincount(y[unasked], minlength=len(block))
                pairs.append((x, y))
        while True:
            before = roots.copy()
            for x, y in pairs:
                low = np.minimum(roots[x], roots[y])
                np.minimum.at(roots, x, low)
                np.minimum.at(roots, y, low)
            if (before == roots).all():
                break
        touched = (counts > 0) | (roots != ids)
        return pd.DataFrame({"vec_id": ids[touched], "n": counts[touched], "root": roots[touched]})

    cells = _meetings(rows).groupBy("label", "place", "stored_in", "asking_in")
    return cells.applyInPandas(search, "vec_id long, n long, root long")


def near_duplicate_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Groups of linked vectors: (vec_id, n_links, component_id, kept).

    ``vectors`` has the columns vec_id (long), label and ``vector``; others are left out.
    ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest vec_id
    that links lead to, and the vector of that id is the one to keep.

    There is one row per vec_id.  Of rows that repeat an id, the first in the order of
    label and vector counts.  Rows without an id are all returned and kept.  Vectors that
    are null, empty, zero or hold nulls or infinite values are linked with nothing, and so
    are those without a label and those of another length than most.
    """
    vectors = vectors.select("vec_id", "label", F.col(vector).alias("vector"))
    ids = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.count("*").alias("rows"))
    named = vectors.where("vec_id IS NOT NULL")
    if not ids.where("rows > 1").isEmpty():
        named = named.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    usable = named.where(is_whole(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    length, n = usual_length(usable, "vector")
    usable = usable.where(F.size("vector") == length)
    nameless = vectors.where("vec_id IS NULL").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    if n:
        index = _fitted_index(usable, n)
        rows = cut_lineage(_indexed(usable, index))
        found = _found_links(rows, index)
        core = rows.where("home % 2 = 1").select("vec_id", "label", "home")
        cores = cut_lineage(core.groupBy("label", "home").agg(F.count("*").alias("held"), F.min("vec_id").alias("root")))
        core = with_small(core, cores, ["label", "home"]).where("held > 1").select("vec_id", F.col("held") - 1, "root")
        found = cut_lineage(found.union(core))
        counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
        roots = connect(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
        linked = counts.join(roots, F.col("vec_id") == F.col("id"))
        linked = linked.select("vec_id", "n_links", F.col("root").alias("component_id"))
    else:
        linked = ids.limit(0).select("vec_id", F.col("rows").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = ids.select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    rows = rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(nameless)


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near-duplicate vectors of a folder."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
