"""Overlapping topics: every document gets a share of each, for files that treat several subjects at once."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.plans.corpus import document_tokens, version_dir
from topictree.plans.terms import MIN_DF, VOCAB_SIZE, collected_vocabulary
from topictree.session import cut_lineage
from topictree.sources.versions import is_finished, mark_finished

TOPICS = 5
ROUNDS = 30


def topic_mixture(
    docs: DataFrame, id_col: str, terms: list[str], topics: int = TOPICS, rounds: int = ROUNDS, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Learn topics over ``terms`` by latent Dirichlet allocation, each round over all documents.

    ``docs`` needs ``id_col`` and ``filtered``.  Returns ``(id, topic, share)``, where a
    document's shares sum to 1, and ``(topic, term, probability)``.  A document without
    any of the terms has one row with a null topic and share 0.
    """
    if not terms:
        nothing = docs.select(id_col, F.lit(None).cast("int").alias("topic"), F.lit(0.0).alias("share"))
        return nothing, docs.sparkSession.createDataFrame([], "topic int, term string, probability double")
    counted = CountVectorizerModel.from_vocabulary(terms, "filtered", "features").transform(docs)
    counted = cut_lineage(counted.select(id_col, "features"))
    # The first rounds count most with an offset of 1, which suits rounds over all documents.
    model = LDA(k=topics, maxIter=rounds, seed=seed, learningOffset=1.0, subsamplingRate=1.0).fit(counted)

    shares = vector_to_array("topicDistribution")
    known = F.aggregate("shares", F.lit(0.0), lambda total, share: total + share) > 0
    placed = model.transform(counted).select(id_col, shares.alias("shares")).withColumn("known", known)
    share = F.when(F.col("known"), F.col("shares")).otherwise(F.array(F.lit(0.0)))
    placed = placed.select(id_col, "known", F.posexplode(share).alias("topic", "share"))

    names = F.array(*[F.lit(t) for t in terms])
    weights = F.explode(F.arrays_zip("termIndices", "termWeights")).alias("w")
    words = model.describeTopics(len(terms)).select("topic", weights)
    return (
        placed.select(id_col, F.when(F.col("known"), F.col("topic")).alias("topic"), "share"),
        words.select(
            "topic", F.get(names, F.col("w.termIndices")).alias("term"), F.col("w.termWeights").alias("probability")
        ),
    )


def document_topic_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's share of five overlapping topics: ``(file_id, topic, share)``.

    The topics' term probabilities are written next to the shares, in ``topics``.
    """
    settings = (TOPICS, ROUNDS, VOCAB_SIZE, MIN_DF)
    path = version_dir(spark, "topic_mixture", folder, "archive_files", "stop_words", settings=settings)
    if not is_finished(spark, path):
        docs = cut_lineage(document_tokens(spark, folder).select("file_id", "filtered"))
        terms = [r.term for r in collected_vocabulary(docs).orderBy("term_idx").collect()]
        shares, topics = topic_mixture(docs, "file_id", terms)
        topics.write.mode("overwrite").parquet(f"{path}/topics")
        shares.write.mode("overwrite").parquet(f"{path}/shares")
        mark_finished(spark, path)
    return spark.read.parquet(f"{path}/shares")
