"""Linked vectors against the cosine of every pair."""

import numpy as np
import pytest

from topictree.llm import embeddings
from topictree.llm.embeddings import COSINE, near_duplicate_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, HOME string"


def compared(rows):
    """(links, component) of each vector."""
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    points = np.array([r[2] for r in rows])
    points = points / np.abs(points).max(axis=1, keepdims=True)
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (points @ points.T >= COSINE) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    roots = ids.copy()
    while True:
        after = np.minimum(roots, np.where(linked, roots, ids.max()).min(1))
        if (after == roots).all():
            return {int(i): (int(n), int(r)) for i, n, r in zip(ids, linked.sum(1), roots)}
        roots = after


def built_vectors(width):
    """Random vectors with chains of ever less similar ones, small groups and one large group of near copies."""
    draw = np.random.default_rng(4)
    rows = list(draw.normal(size=(900, width)))
    for i in range(0, 300, 10):
        for _ in range(6):
            rows.append(rows[-1 if len(rows) % 6 else i] + draw.normal(size=width) * 0.33)
    rows += list(rows[5] + draw.normal(size=(700, width)) * 0.1)
    rows += [rows[5]] * 40 + [rows[9] * 1e200, rows[9] * 1e-200]
    labels = draw.integers(0, 3, len(rows))
    labels[1080:] = 1
    return [(int(i), int(a), [float(x) for x in v]) for i, a, v in zip(draw.permutation(len(rows)), labels, rows)]


def got(spark, rows):
    table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA).repartition(6)
    return near_duplicate_vectors(table).collect()


@pytest.mark.parametrize("block", [4096, 300])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "LIST_ROWS", 100)
    rows = built_vectors(32)
    want = compared(rows)
    found = {r.vec_id: (r.n_links, r.component_id) for r in got(spark, rows)}
    assert found.keys() == want.keys()
    links = sum(n for n, _ in want.values())
    assert sum(n for n, _ in found.values()) >= 0.99 * links
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(found[i] == want[i] for i in want) >= 0.99 * len(want)


def test_odd_rows(spark):
    vector = [1.0, 2.0, 3.0]
    rows = [(1, 1, vector), (2, 1, vector), (2, 1, vector), (3, None, vector), (4, 2, vector), (5, 1, None), (6, 1, [])]
    rows += [(7, 1, [0.0] * 3), (8, 1, [1.0, None, 3.0]), (9, 1, [1.0, float("nan"), 3.0]), (10, 1, [1.0, 2.0]), (None, 1, vector)]
    found = sorted(tuple(r) for r in got(spark, rows) if r.vec_id is not None)
    assert found == [(1, 1, 1, True), (2, 1, 1, False)] + [(i, 0, i, True) for i in range(3, 11)]
    assert [tuple(r) for r in got(spark, rows) if r.vec_id is None] == [(None, 0, None, True)]
    assert got(spark, []) == [] and len(got(spark, [(5, 1, None)])) == 1
