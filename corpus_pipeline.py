"""From raw documents to the shards of a training set."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm import decontamination, language, mixing, sharding, similarity
from topictree.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are in no language: those without a text or a letter.

    If no document says its language, there is none to tell apart and only the letters count.
    """
    model = language.fit_languages(docs)
    if not model.families:
        return language.with_letters(docs)
    found = language.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.keep_one_per_class(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source fills the same share of the bytes."""
    return mixing.mix_sources(docs).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Say for every document which shard and slot it goes to."""
    return sharding.shard_manifest(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send the documents of ``folder`` through all stages; each stage's result is written and read back."""
    out = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
