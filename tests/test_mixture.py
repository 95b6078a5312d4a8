"""Overlapping topics on planted documents."""

from __future__ import annotations

import numpy as np
import pytest

from topictree.plans.mixture import topic_mixture


def test_shares_follow_the_words_of_each_subject(spark):
    rng = np.random.default_rng(5)
    terms = [f"{subject}{i}" for subject in "ab" for i in range(10)]
    rows, truth = [], {}
    for i in range(120):
        truth[i] = (i % 5) / 4  # the part of the text that is about subject a
        n = int(40 * truth[i])
        rows.append((i, [f"a{j}" for j in rng.integers(0, 10, n)] + [f"b{j}" for j in rng.integers(0, 10, 40 - n)]))
    rows += [(1000, []), (1001, ["", "unknown"])]
    docs = spark.createDataFrame(rows, "doc_id long, filtered array<string>")
    shares, words = topic_mixture(docs, "doc_id", terms, topics=2)
    found: dict = {}
    for r in shares.collect():
        found.setdefault(r.doc_id, {})[r.topic] = r.share
    probability = {(r.topic, r.term): r.probability for r in words.collect()}
    for topic in (0, 1):
        assert sum(probability[topic, t] for t in terms) == pytest.approx(1)
    about_a = max((0, 1), key=lambda t: sum(probability[t, f"a{i}"] for i in range(10)))
    for doc, part in truth.items():
        assert sum(found[doc].values()) == pytest.approx(1, abs=1e-6)
        assert found[doc][about_a] == pytest.approx(part, abs=0.15)
    assert found[1000] == found[1001] == {None: 0.0}


def test_no_terms_give_no_topics(spark):
    docs = spark.createDataFrame([(1, ["x"])], "doc_id long, filtered array<string>")
    shares, words = topic_mixture(docs, "doc_id", [])
    assert [tuple(r) for r in shares.collect()] == [(1, None, 0.0)]
    assert words.collect() == []
