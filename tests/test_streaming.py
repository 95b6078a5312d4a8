"""Streams over incoming files split into several deliveries, with a stop and a restart."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from conftest import normalised
from pyspark.sql import Window
from pyspark.sql import functions as F

from topictree.functions.text import clean_text, remove_stop_words, tokenize
from topictree.operators.terms import term_statistics
from topictree.plans import corpus
from topictree.sources.files import read_table, stop_word_list
from topictree.streaming import incoming

TABLES = ("archive_files", "archives", "stop_words")


@pytest.fixture()
def split_folder(spark, small_dir, tmp_path):
    """A copy of the tables whose incoming files arrive as three files, plus a later fourth.

    Every incoming row is delivered again in a later file, so repeats cross batch boundaries.
    """
    for t in TABLES:
        shutil.copy(Path(small_dir) / f"{t}.parquet", tmp_path / f"{t}.parquet")
    rows = spark.read.parquet(f"{small_dir}/incoming_files.parquet")
    ordered = rows.withColumn("part", F.ntile(4).over(Window.orderBy("ingested_at", "file_id")))
    target = tmp_path / "incoming_files.parquet"
    for part in (1, 2, 3):
        chunk = ordered.where(F.col("part").isin(part, part + 1) if part < 3 else F.col("part") == part).drop("part")
        chunk.coalesce(1).write.mode("append").parquet(str(target))
    later = ordered.where(F.col("part") == 4).drop("part")
    return tmp_path, later, target


def _batch_incoming(spark, folder: Path):
    return spark.read.parquet(str(folder / "incoming_files.parquet"))


def test_streams_equal_batch_after_restart(spark, split_folder):
    folder, later, target = split_folder
    first = normalised(incoming.stream_term_counts(spark, str(folder)).collect())
    assert first
    later.coalesce(1).write.mode("append").parquet(str(target))

    counts = incoming.stream_term_counts(spark, str(folder))
    distinct = _batch_incoming(spark, folder).dropDuplicates(["file_id"])
    stops = stop_word_list(read_table(spark, str(folder), "stop_words"))
    toks = distinct.select(remove_stop_words(tokenize(clean_text("content")), stops).alias("filtered"))
    assert normalised(counts.collect()) == normalised(term_statistics(toks).collect())

    merged = incoming.stream_merge_incoming(spark, str(folder))
    assert normalised(merged.collect()) == normalised(corpus.merge_incoming_files(spark, str(folder)).collect())

    daily = incoming.daily_ingest_counts(spark, str(folder))
    assert daily.agg(F.sum("n_files")).first()[0] == distinct.count()

    checked = incoming.stream_quarantine_incoming(spark, str(folder))
    assert checked.count() == distinct.count()
    assert checked.select("file_id").distinct().count() == distinct.count()

    # A rerun with nothing new changes nothing.
    again = incoming.stream_term_counts(spark, str(folder))
    assert normalised(again.collect()) == normalised(counts.collect())
