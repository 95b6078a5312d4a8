"""Mixing sources to target weights by Poisson replication.

A training mix wants every source to fill a given share of it.  Each source
gets a mean repetition rate: the size it should have in the mix over the size it
has.  Every document then draws its own number of copies from a Poisson
distribution with that mean, by inverting the distribution at a uniform number
hashed from the document.  The draw needs no counter or random state, so a task
that is run again makes the same copies.  The copies are spread over all
partitions and ordered by hash, which shuffles the whole mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.columns import text_size, without
from topictree.session import cut_lineage

# A Poisson variable with a large mean is the sum of variables with small ones.
# With means of at most PART_RATE the tail beyond PART_COPIES copies has a
# probability below 1e-28.
PART_RATE = 16.0
PART_COPIES = 80
MAX_BROADCAST_SOURCES = 100_000


def _uniform(hashed: Column) -> Column:
    """A double in [0, 1) from the upper 53 bits of a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def _poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0 to PART_COPIES copies."""
    first = F.exp(-rate)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PART_COPIES)),
        F.struct(first.alias("p"), F.array(first).alias("steps")),
        lambda acc, k: F.struct(
            (acc["p"] * rate / k).alias("p"),
            F.concat(
                acc["steps"], F.array(F.element_at(acc["steps"], -1) + acc["p"] * rate / k)
            ).alias("steps"),
        ),
        lambda acc: acc["steps"],
    )


def source_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0
) -> DataFrame:
    """Mean copies per document of each source: (source, n_docs, n_bytes, rate).

    The mix has ``epochs`` times the bytes of ``docs``, and source ``s`` fills
    ``weights[s]`` of it, relative to the sum of the weights of the sources that
    occur.  Without ``weights`` every source fills the same share.  A source that
    ``weights`` does not name gets rate 0.  Documents without a source count as one
    source, named None.
    """
    sizes = docs.groupBy(F.col("source")).agg(
        F.count("*").alias("n_docs"), F.sum(text_size(F.col("text"))).alias("n_bytes")
    )
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    # One row per source is kept, so that the texts are measured only once.
    sizes = cut_lineage(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("n_bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_bytes") / F.col("n_bytes") * epochs
    return sizes.join(F.broadcast(total)).select(  # total is one row
        "source", "n_docs", "n_bytes", F.coalesce(rate, F.lit(0.0)).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, and shuffle them.

    ``docs`` needs the columns doc_id, text and source; all its columns are kept.
    Added are ``copy_no`` (0 for the first copy) and ``order_key``, a random long by
    which the rows of each written partition are sorted.  Input columns of these
    names are replaced.  Rows equal in doc_id and text draw the same number of
    copies.  Null and empty texts count as one byte.  An empty table gives an empty
    result.
    """
    docs = without(docs, "copy_no", "order_key")
    rates = source_rates(docs, weights, epochs).where("rate > 0")
    parts = F.ceil(F.col("rate") / PART_RATE)
    rates = rates.select(
        F.col("source").alias("rate_source"),
        parts.alias("parts"),
        _poisson_steps(F.col("rate") / parts).alias("steps"),
    )
    if rates.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").alias("doc_source"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw"),
    ).join(rates, F.col("doc_source").eqNullSafe(F.col("rate_source")))
    copies = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("parts")),
        F.lit(0),
        lambda n, part: n
        + F.size(F.filter("steps", lambda p: p <= _uniform(F.xxhash64(F.col("draw"), part)))),
    )
    rows = rows.select("doc", "draw", copies.alias("copies")).where("copies > 0")
    copy_no = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy_no")
    order_key = F.xxhash64(F.lit(seed + 1), F.col("draw"), F.col("copy_no")).alias("order_key")
    rows = rows.select("doc", "draw", copy_no).select("doc.*", "copy_no", order_key)
    return rows.repartition(F.xxhash64(F.lit(seed + 2), F.col("order_key"))).sortWithinPartitions("order_key")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source fills the same share of the bytes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
