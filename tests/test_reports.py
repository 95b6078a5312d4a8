"""Reports on the topic tree, worked out again from its assignments and centroids."""

import math
from collections import Counter, defaultdict

import pytest

from topictree.plans import corpus, tree


@pytest.fixture(scope="module")
def places(spark, small_dir):
    """Each path's cluster and subcluster."""
    return {r.uri: (r.cluster_id, r.subcluster_id) for r in tree.cluster_text_files(spark, small_dir).collect()}


def test_views_hold_both_levels(spark, small_dir, places):
    rows = [tuple(r) for r in tree.cluster_views(spark, small_dir).collect()]
    want = [("firstLevelTable", uri, a) for uri, (a, _) in places.items()]
    want += [(f"secondLevelTable_{a}", uri, b) for uri, (a, b) in places.items()]
    assert sorted(rows) == sorted(want)
    first = spark.sql("SELECT uri, prediction FROM firstLevelTable").collect()
    assert {r.uri: r.prediction for r in first} == {uri: a for uri, (a, _) in places.items()}


def test_preview_is_the_start_of_a_cluster(spark, small_dir, places):
    texts = {r.file_id: r.cleaned for r in corpus.clean_text(spark, small_dir).collect()}
    cleaned = {r.doc_id: texts[r.file_id] for r in corpus.read_text_corpus(spark, small_dir).collect()}
    members = sorted((uri for uri, (a, _) in places.items() if a == 0), key=lambda uri: uri.encode())
    rows = [tuple(r) for r in tree.cluster_preview(spark, small_dir).collect()]
    assert rows == [(uri, places[uri][1], cleaned[uri]) for uri in members[:20]]


def test_members_of_all_clusters_are_the_corpus(spark, small_dir):
    tokens = {r.file_id: r.filtered for r in corpus.preprocess_corpus(spark, small_dir).collect()}
    clusters = {r.file_id: r.cluster_id for r in tree.level1_assignments(spark, small_dir).collect()}
    assert clusters.keys() == tokens.keys()
    for cluster in range(5):
        rows = tree.cluster_members(spark, small_dir, cluster).collect()
        assert {r.file_id: r.filtered for r in rows} == {i: tokens[i] for i, c in clusters.items() if c == cluster}


def test_keywords_are_the_heaviest_terms(spark, small_dir):
    weights = defaultdict(list)
    for r in tree.level1_centroids(spark, small_dir).collect():
        if r.weight > 0:
            weights[r.cluster_id].append((-r.weight, r.term))
    want = {(c, k): (t, -w) for c, found in weights.items() for k, (w, t) in enumerate(sorted(found)[:10], 1)}
    assert {(r.cluster_id, r.rank): (r.term, r.weight) for r in tree.cluster_keywords(spark, small_dir).collect()} == want


def test_cost_sums_squared_distances(spark, small_dir, places):
    rows = {(r.level, r.cluster_id): r for r in tree.kmeans_cost(spark, small_dir).collect()}
    sizes = Counter(a for a, _ in places.values())
    assert {k: r.n_docs for k, r in rows.items()} == {(level, a): n for a, n in sizes.items() for level in (1, 2)}
    # Level 1 again, from TF-IDF weights of the visible files' newest versions.
    model = tree.folder_tree(spark, small_dir)
    centres = defaultdict(dict)
    for r in model.centroids(spark, 1).collect():
        centres[r.cluster][r.term] = r.weight
    idf = {r.term: r.idf for r in model.vocabulary(spark, 1).collect()}
    tokens = {r.file_id: r.filtered for r in corpus.preprocess_corpus(spark, small_dir).collect()}
    costs = Counter()
    for r in corpus.read_text_corpus(spark, small_dir).collect():
        cluster, counts = places[r.doc_id][0], Counter(tokens[r.file_id])
        costs[cluster] += sum((counts[t] * idf[t] - centres[cluster].get(t, 0)) ** 2 for t in idf)
    assert all(math.isclose(rows[1, a].cost, cost, rel_tol=1e-6, abs_tol=1e-6) for a, cost in costs.items())
