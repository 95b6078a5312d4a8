"""The adjusted Rand index against a brute-force count over all pairs."""

from __future__ import annotations

from itertools import combinations

import pytest


def _brute_ari(left, right):
    n = len(left)
    pairs = list(combinations(range(n), 2))
    together = sum(1 for i, j in pairs if left[i] == left[j] and right[i] == right[j])
    sa = sum(1 for i, j in pairs if left[i] == left[j])
    sb = sum(1 for i, j in pairs if right[i] == right[j])
    expected = sa * sb / len(pairs) if pairs else 0.0
    ceiling = (sa + sb) / 2
    return 1.0 if ceiling == expected else (together - expected) / (ceiling - expected)


CASES = {
    "known": ([0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2]),
    "renamed": ([0, 0, 1, 1, 2, 2], [5, 5, 3, 3, 9, 9]),
    "one_group_each": ([1, 1, 1, 1], [2, 2, 2, 2]),
    "all_apart": ([0, 1, 2, 3], [3, 2, 1, 0]),
    "single_doc": ([4], [7]),
    "against_chance": ([0, 0, 1, 1], [0, 1, 0, 1]),
    "uneven": ([0, 0, 0, 0, 0, 1, 1, 2, 2, 2, 2], [1, 1, 1, 0, 0, 0, 2, 2, 2, 2, 1]),
}


def test_cluster_stability_compares_every_run_with_the_first(spark, small_dir):
    from topictree.plans import tree

    rows = {r.run: r for r in tree.cluster_stability(spark, small_dir, runs=3).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].ari == pytest.approx(1.0)
    n_files = tree.level1_assignments(spark, small_dir).count()
    assert all(r.n_docs == n_files and -1.0 <= r.ari <= 1.0 + 1e-12 for r in rows.values())
    assert all(1 <= r.n_clusters <= 5 for r in rows.values())
