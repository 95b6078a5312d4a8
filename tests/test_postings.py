"""Positions of words inside documents."""

from __future__ import annotations

from topictree.operators.postings import postings
from topictree.plans.terms import archive_search_index


def test_positions_count_every_word_but_list_only_the_wanted(spark):
    rows = [(1, ["b", "", "a", "the", "b"]), (2, []), (3, None), (4, ["the"]), (5, ["a"])]
    docs = spark.createDataFrame(rows, "doc_id int, words array<string>").coalesce(1)
    found = docs.select("doc_id", postings("words", ["", "the"]).alias("found")).collect()
    got = {r.doc_id: {e.term: e.positions for e in r.found} for r in found}
    assert got == {1: {"b": [0, 4], "a": [2]}, 2: {}, 3: {}, 4: {}, 5: {"a": [0]}}


def test_search_index_gathers_positions_without_an_aggregation(spark, small_dir, monkeypatch):
    plans = []

    def unwritten(table, path):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return table

    monkeypatch.setattr("topictree.plans.terms.write_once", unwritten)
    archive_search_index(spark, small_dir)
    # Collecting positions across rows sorts every word of the archive, and spills.
    assert "collect_list" not in plans[0]
