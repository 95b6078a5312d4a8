"""Mixes meet their weights, and a document's copies depend on nothing but the document."""

from collections import Counter

from topictree.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, COPY_NO string"


def sizes(rows):
    total = Counter()
    for r in rows:
        total[r.source] += len((r.text or "").encode()) + 1
    return total


def test_sources_fill_their_shares(spark):
    rows = [(i, "x" * 99, "hot" if i % 10 else "small", "") for i in range(8000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"hot": 1.0, "small": 3.0}).collect()
    got = sizes(mixed)
    assert abs(got["small"] / sum(got.values()) - 0.75) < 0.03
    assert abs(sum(got.values()) / 800_000 - 1) < 0.05
    copies = Counter(r.doc_id for r in mixed)
    numbers = {(r.doc_id, r.copy_no) for r in mixed}
    assert numbers == {(d, k) for d, n in copies.items() for k in range(n)}
    again = mix_sources(docs.repartition(7), {"hot": 1.0, "small": 3.0}).collect()
    assert Counter(r.doc_id for r in again) == copies


def test_copies_follow_a_poisson_distribution(spark):
    rows = [(i, "x", "a" if i < 20000 else "b", "") for i in range(60000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 2.0, "b": 1.0})  # a: 2 copies on average
    copies = Counter(Counter(r.doc_id for r in mixed.where("source = 'a'").collect()).values())
    for k, p in ((1, 0.2707), (2, 0.2707), (3, 0.1804), (6, 0.0120)):
        assert abs(copies[k] / 20000 - p) < 0.015


def test_odd_rows(spark):
    rows = [(1, None, None, ""), (1, None, None, ""), (None, "", "a", ""), (2, "y" * 300_000, "b", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {None: 1.0}).collect()
    assert {r.source for r in mixed} == {None}
    assert mix_sources(docs.limit(0)).collect() == []
