"""Short codes for vectors by ball k-means.

A vector is cut into parts of equal length, and each part is replaced by the number of
the nearest entry of its codebook.  The codebooks are fitted to all vectors by k-means.
Everything is done in whole numbers, so the result does not depend on how rows are dealt.

Most distances need not be computed.  The parts that an entry had in the last round, in
one slice of rows, form a ball around it:

* Only entries closer than twice the ball's radius, its neighbours, can take a part away.
* A part closer than half the way to the nearest neighbour is in the ball's core and stays.
* The others lie in rings.  The further out a ring, the more neighbours its parts are
  compared with, in the order of their distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.vectors import is_whole, stacked, usual_length, with_small
from topictree.session import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Components beyond this count as this, so that sums of squares fit into 64 bits.
LARGEST = 1 << 26
# Neighbours are added to a ring by so many at a time.
RING = 16


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number points and entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    # Products of small numbers are exact in floating point, where they are much faster.
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    squares = (points * points).sum(1)[:, None] + (entries * entries).sum(1) - 2 * points @ entries.T
    return squares.astype(np.int64)


def nearest_entries(points: np.ndarray, entries: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first among equals, and its squared distance.

    ``last`` holds the entries that the points had before.
    """
    apart = _distances(entries, entries)
    order = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, order, 1)
    gaps = points - entries[last]
    best, found = (gaps * gaps).sum(1), last.copy()
    for entry in np.unique(last):
        ball = np.flatnonzero(last == entry)
        # Entries more than twice as far from the ball's entry as a point cannot be nearest to it.
        rivals = np.searchsorted(apart[entry], 4 * best[ball], "right")
        rings = -(-rivals // RING) * (rivals > 1)
        for ring in np.unique(rings[rings > 0]):
            members = ball[rings == ring]
            tried = np.sort(order[entry, : rivals[rings == ring].max()])
            squares = _distances(points[members], entries[tried])
            place = squares.argmin(1)
            found[members], best[members] = tried[place], squares[np.arange(len(members)), place]
    return found, best


def _assign(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` with the codes of the nearest entries and the sum of the squared distances."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, codes = stacked(batch["numbers"], np.int64), stacked(batch["codes"], np.int64)
            error = np.zeros(len(points), np.int64)
            for part, values in enumerate(np.split(points, PARTS, axis=1)):
                codes[:, part], squares = nearest_entries(values, codebooks[part], codes[:, part])
                error += squares
            codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel(), pa.int32()), PARTS).cast(pa.list_(pa.int32()))
            batch = batch.set_column(batch.schema.get_field_index("codes"), "codes", codes)
            yield batch.set_column(batch.schema.get_field_index("error"), "error", pa.array(error))

    return cut_lineage(rows.mapInArrow(assign, rows.schema))


def _means(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points, codes = stacked(batch["numbers"], np.int64), stacked(batch["codes"], np.int64)
            for part, values in enumerate(np.split(points, parts, axis=1)):
                # The last column counts the parts.
                np.add.at(totals[part], codes[:, part], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

    sums = rows.select("numbers", "codes").mapInArrow(add_up, "place long, total long")
    # As many rows as the codebooks have numbers.
    found = sums.groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    totals[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)


def compress_vectors(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes for vectors, and the codebooks they refer to.

    ``vectors`` has the columns vec_id, label and ``vector``; others are left out.  The
    codes come as rows of (vec_id, label, codes, error), ``error`` being the squared
    distance to the coded vector in units of 1 / SCALE.  ``codebooks[part, entry]`` holds
    an entry's whole numbers.

    Vectors that are null or empty or hold nulls or infinite values get no row, nor do
    those of another length than most.  A length that PARTS does not divide is filled up
    with zeros.  Repeated rows each get a code.  The codebooks start as the vectors with
    the smallest ids, of which a table of fewer vectors has fewer.
    """
    kept = vectors.where(is_whole(F.col(vector)))
    length, _ = usual_length(kept, vector)
    kept = kept.where(F.size(vector) == length)
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int"))
    numbers = F.concat(whole, F.array_repeat(F.lit(0), -length % PARTS))
    rows = kept.select("vec_id", "label", numbers.alias("numbers"))
    first_ids = [r[0] for r in rows.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(ENTRIES).collect()]
    first = rows.where(F.col("vec_id").isin([i for i in first_ids if i is not None]))
    if None in first_ids:
        first = first.union(rows.where("vec_id IS NULL"))
    first = first.groupBy("vec_id").agg(F.min("numbers").alias("numbers")).orderBy(F.asc_nulls_last("vec_id")).collect()
    if not first:
        none = rows.selectExpr("vec_id", "label", "CAST(array() AS array<int>) AS codes", "0L AS error")
        return none, np.zeros((PARTS, 0, 0), np.int64)
    codebooks = np.stack(np.split(np.array([r.numbers for r in first], np.int64), PARTS, axis=1))
    rows = rows.select("*", F.array_repeat(F.lit(0), PARTS).alias("codes"), F.lit(0).cast("long").alias("error"))
    for _ in range(ROUNDS):
        rows = _assign(rows, codebooks)
        codebooks = _means(rows, codebooks)
    return _assign(rows, codebooks).select("vec_id", "label", "codes", "error"), codebooks


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector of a folder, with the error summed over each label."""
    rows, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    return with_small(rows, labels, ["label"]).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
