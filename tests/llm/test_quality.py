"""The line field: exact marginals, and quality of texts it has not seen."""

import random
from itertools import product

import numpy as np

from topictree.llm.quality import fit_quality, marginals, score_quality

SCHEMA = "doc_id long, text string, SCORE string"


def test_marginals_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(1)
    n_lines = np.array([4, 1, 3])
    unary, change = draw.normal(size=8) * 2, draw.normal(size=(2, 2))
    got, changes = marginals(unary, change, n_lines)
    want, want_changes, first = [], np.zeros((2, 2)), 0
    for n in n_lines:
        total, good, seen = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=n):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(unary[first : first + n] @ np.array(labels) + sum(change[s] for s in steps))
            total += weight
            good += weight * np.array(labels)
            for s in steps:
                seen[s] += weight
        want.extend(good / total)
        want_changes += seen / total
        first += n
    assert np.allclose(got, want) and np.allclose(changes, want_changes)


def written(seed, n=200):
    """Made-up prose (even doc_id) and made-up junk (odd doc_id)."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9)))
    rows = []
    for i in range(n):
        if i % 2:
            lines = [draw.choice(["BUY NOW!!! $$$", "click here >>> #1", "| 12 | 99 | ** |", "FREE FREE FREE !!"]) for _ in range(8)]
        else:
            lines = [" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(draw.randrange(1, 9))]
        rows.append((seed * n + i, "\n".join(lines), ""))
    return rows


def test_new_texts_and_odd_ones(spark):
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(7, None), (None, 1)], "doc_id long, quality int")
    field = fit_quality(spark.createDataFrame(written(0), SCHEMA), labels)
    odd = [(900, None, ""), (901, "", ""), (902, "x" * 500_000, ""), (903, "\n" * 50_000, "")]
    got = score_quality(spark.createDataFrame(written(1) + odd, SCHEMA), field)
    assert got.columns == ["doc_id", "text", "score", "predicted"]
    got = {r.doc_id: r for r in got.collect()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert got[900].score == got[901].score
    assert sum(got[i].predicted == 1 - i % 2 for i in range(200, 400)) >= 195


def test_without_labels_every_text_is_even(spark):
    docs = spark.createDataFrame(written(0, 4), SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {0.5}
