"""Plan shapes that keep the jobs cheap on large inputs."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from topictree.operators.terms import fit_vocabulary, term_statistics
from topictree.plans.corpus import document_tokens, near_duplicate_minhash
from topictree.sources.files import spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_leaves_a_well_split_table_alone(spark):
    parallelism = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=parallelism * 2)
    assert spread(wide) is wide
    assert "RoundRobinPartitioning" not in _plan(spread(wide))


def test_spread_splits_a_single_partition_table(spark):
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))


def test_spread_deals_out_a_file_whose_rows_are_all_in_one_split(spark, tmp_path):
    texts = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(1000)]
    pq.write_table(pa.table({"id": range(1000), "text": texts}), tmp_path / "one.parquet", row_group_size=1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = spark.read.parquet(str(tmp_path / "one.parquet"))
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        rows = spread(table).select("id", F.spark_partition_id().alias("split")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.id for r in rows) == list(range(1000))
    assert max(Counter(r.split for r in rows).values()) < 250


def test_corpus_vocabulary_is_a_per_task_top_k(spark):
    rows = [(i, [f"t{i % 7}", f"t{i % 3}", f"u{i}"]) for i in range(60)]
    tokens = spark.createDataFrame(rows, "file_id long, filtered array<string>")
    vocab = fit_vocabulary(tokens, 4, 2)
    plan = _plan(vocab)
    # The ungrouped ranking must not gather every term into one partition.
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    got = [r.term for r in vocab.orderBy("term_idx").collect()]
    freq = tokens.select(F.explode("filtered").alias("term")).groupBy("term").count()
    df = tokens.select(F.explode(F.array_distinct("filtered")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    ranked = freq.join(df, "term").where(F.col("df") >= 2).orderBy(F.desc("count"), "term")
    expected = [r.term for r in ranked.limit(4).collect()]
    assert got == expected


def test_grouped_vocabulary_limits_each_group_before_the_shuffle(spark):
    rows = [(i, i % 2, [f"t{i % 5}", f"t{i % 4}", f"u{i}"]) for i in range(80)]
    tokens = spark.createDataFrame(rows, "file_id long, node int, filtered array<string>")
    vocab = fit_vocabulary(tokens, 3, 2, ["node"])
    # A group holding most documents must not ship all its terms to the ranking task.
    assert "WindowGroupLimit" in _plan(vocab)
    counts = {r.node: r["count"] for r in vocab.groupBy("node").count().collect()}
    assert counts == {0: 3, 1: 3}


def test_repeated_deliveries_are_dropped_before_texts_become_tokens(spark, small_dir):
    plan = _plan(document_tokens(spark, small_dir))
    # Tokens take several times the memory of their text, so the shuffle carries the text.
    assert "split(" in plan
    assert "split(" not in plan[plan.index("Exchange hashpartitioning(file_id") :]


def test_near_duplicate_search_cleans_each_text_once(spark, small_dir):
    # The sets are read several times; what is left to do must not start from the raw texts.
    assert "regexp_replace" not in _plan(near_duplicate_minhash(spark, small_dir))


def test_terms_are_counted_without_a_row_per_token(spark):
    tokens = spark.createDataFrame([(1, ["a", "b", "a"])], "file_id long, filtered array<string>")
    assert "explode" not in _plan(term_statistics(tokens))
