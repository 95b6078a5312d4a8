"""The two-level topic tree on planted and degenerate inputs, and its laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from topictree.operators import kmeans
from topictree.operators.features import featurize, vocabulary_index
from topictree.operators.kmeans import GroupedKMeans, assign, centers_frame
from topictree.plans import hierarchy
from topictree.plans.hierarchy import HierarchyModel, fit_hierarchy


def _tokens(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, filtered array<string>")


@pytest.fixture(scope="module")
def planted(spark):
    """Five topics of three subtopics, twelve documents each: 'topic<p>' 200 times, 'sub<p><c>' once."""
    rows, truth = [], {}
    i = 0
    for p in "abcde":
        for c in "xyz":
            for _ in range(12):
                rows.append((i, [f"topic{p}"] * 200 + [f"sub{p}{c}"]))
                truth[i] = (p, c)
                i += 1
    tokens = _tokens(spark, rows).repartition(4)
    model, out = fit_hierarchy(tokens, "doc_id")
    return model, {r.doc_id: r for r in out.collect()}, truth


def _same_partition(labels: dict, truth: dict) -> bool:
    groups: dict = {}
    for k, v in labels.items():
        groups.setdefault(v, set()).add(truth[k])
    return all(len(s) == 1 for s in groups.values()) and len(groups) == len(set(truth.values()))


def test_planted_topics_are_recovered(planted):
    model, rows, truth = planted
    assert _same_partition({k: r.cluster_id for k, r in rows.items()}, {k: t[0] for k, t in truth.items()})
    assert _same_partition(
        {k: (r.cluster_id, r.subcluster_id) for k, r in rows.items()}, truth
    )


def test_level2_is_refitted_inside_each_parent(planted):
    model, _, _ = planted
    idf2 = {(node, term): idf for node, term, _, _, _, _, idf in model.vocab2}
    # The parent's own topic word is in all of its documents, so it weighs nothing there.
    zero = [v for (node, term), v in idf2.items() if term.startswith("topic")]
    assert zero and all(v == 0 for v in zero)
    assert all(v == pytest.approx(np.log(37 / 13)) for (n, t), v in idf2.items() if t.startswith("sub"))


def test_every_document_is_nearest_to_its_centroid_which_is_the_mean(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [f"w{j}" for j in rng.integers(0, 30, size=rng.integers(1, 40))]) for i in range(300)]
    tokens = _tokens(spark, rows)
    model, out = fit_hierarchy(tokens, "doc_id")
    index = vocabulary_index(model.vocabulary(spark, 1).drop("node"))
    feats = featurize(tokens, index, keep=["doc_id"]).withColumn("node", F.lit(-1))
    scored = assign(feats, centers_frame(spark, model.centers1), "node").collect()
    centers = np.asarray(model.centers1[-1])
    dim = centers.shape[1]
    members: dict[int, list] = {}
    for r in scored:
        x = np.zeros(dim)
        x[list(r.term_idx)] = r.w
        d = ((centers - x) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9
        members.setdefault(r.cluster, []).append(x)
    for j, xs in members.items():
        assert np.abs(np.mean(xs, axis=0) - centers[j]).max() < 1e-4


def test_result_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [f"w{j}" for j in rng.integers(0, 25, size=rng.integers(1, 30))]) for i in range(200)]
    a = {r.doc_id: (r.cluster_id, r.subcluster_id) for r in fit_hierarchy(_tokens(spark, rows).coalesce(1), "doc_id")[1].collect()}
    b = {r.doc_id: (r.cluster_id, r.subcluster_id) for r in fit_hierarchy(_tokens(spark, rows).repartition(7), "doc_id")[1].collect()}
    assert a == b


@pytest.mark.parametrize(
    "rows, clusters",
    [
        ([(i, ["same", "words"]) for i in range(20)], 1),
        ([(i, [f"only{i}"]) for i in range(5)], 1),
        ([(i, ["alpha"] + ["beta"] * (i % 2)) for i in range(30)], 2),
        ([(0, [])] + [(i, ["x", "y"]) for i in range(1, 15)], 2),
    ],
    ids=["identical", "no-vocabulary", "two-points", "empty-document"],
)
def test_degenerate_inputs_keep_every_row(spark, rows, clusters):
    model, out = fit_hierarchy(_tokens(spark, rows), "doc_id")
    got = out.collect()
    assert len(got) == len(rows)
    assert len({r.cluster_id for r in got}) == clusters
    assert all(r.subcluster_id is not None for r in got)


def test_empty_input_gives_empty_result(spark):
    model, out = fit_hierarchy(_tokens(spark, []), "doc_id")
    assert out.collect() == []
    assert "subcluster_id" in out.columns


def test_saved_model_assigns_identically(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = [(i, [f"w{j}" for j in rng.integers(0, 20, size=rng.integers(1, 30))]) for i in range(150)]
    tokens = _tokens(spark, rows)
    model, out = fit_hierarchy(tokens, "doc_id")
    model.save(spark, str(tmp_path / "m"))
    with pytest.raises(Exception):
        model.save(spark, str(tmp_path / "m"))
    model.save(spark, str(tmp_path / "m"), overwrite=True)
    loaded = HierarchyModel.load(spark, str(tmp_path / "m"))
    first = {r.doc_id: (r.cluster_id, r.subcluster_id) for r in out.collect()}
    again = {r.doc_id: (r.cluster_id, r.subcluster_id) for r in loaded.assign(tokens, "doc_id").collect()}
    assert first == again
    for n, c in model.centers2.items():
        assert np.array_equal(np.asarray(c), np.asarray(loaded.centers2[n]))


def test_grouped_kmeans_runs_every_node_independently(spark):
    rows = []
    for node, shift in ((1, 0.0), (2, 100.0)):
        for i in range(40):
            rows.append((node, node * 1000 + i, [0, 1], [shift + (i % 2) * 10.0, 1.0]))
    df = spark.createDataFrame(rows, "node int, doc_id long, term_idx array<int>, w array<double>")
    df = df.withColumn("norm2", F.aggregate("w", F.lit(0.0), lambda a, x: a + x * x))
    fit = GroupedKMeans({1: 2, 2: 3}, id_col="doc_id").fit(df, {1: 2, 2: 2})
    assert len(fit.centers[1]) == 2
    assert len(fit.centers[2]) == 2
    assert sorted(np.asarray(fit.centers[2])[:, 0].tolist()) == [100.0, 110.0]


def test_tree_reports_agree(spark, small_dir):
    from topictree.plans import tree

    mix = tree.archive_topic_mix(spark, small_dir).collect()
    by_archive: dict = {}
    for r in mix:
        by_archive[r.archive_id] = by_archive.get(r.archive_id, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in by_archive.values())
    leaves = {(r.cluster_id, r.subcluster_id): r for r in tree.leaf_keywords(spark, small_dir).collect()}
    plain = {(r.cluster_id, r.subcluster_id): r for r in tree.cluster_hierarchy(spark, small_dir).collect()}
    assert set(leaves) == set(plain)
    assert all(leaves[k].label == plain[k].label and len(leaves[k].keywords) <= 10 for k in leaves)
    assert sum(r.n_docs for r in mix) == sum(r.n_docs for r in plain.values())


def test_reloaded_model_reproduces_the_fit(spark, small_dir):
    from topictree.plans import tree

    fitted = {r.file_id: (r.cluster_id, r.subcluster_id) for r in tree.level2_assignments(spark, small_dir).collect()}
    again = {r.file_id: (r.cluster_id, r.subcluster_id) for r in tree.load_model(spark, small_dir).collect()}
    assert again == fitted
    parents = {r.file_id: r.node for r in tree.drop_feature_space(spark, small_dir).collect()}
    assert parents == {k: v[0] for k, v in fitted.items()}


def test_incoming_topic_shift_counts_each_new_file_once_in_its_first_week(spark, small_dir):
    import datetime as dt
    from pathlib import Path

    import pyarrow.parquet as pq

    from topictree.plans import tree

    rows = tree.incoming_topic_shift(spark, small_dir).collect()
    raw = pq.read_table(str(Path(small_dir) / "incoming_files.parquet"), columns=["file_id", "ingested_at"])
    first: dict = {}
    for fid, ts in zip(raw.column("file_id").to_pylist(), raw.column("ingested_at").to_pylist()):
        if ts is not None and (fid not in first or first[fid] is None or ts < first[fid]):
            first[fid] = ts
        first.setdefault(fid, None)
    weeks: dict = {}
    for ts in first.values():
        week = None if ts is None else (ts.date() - dt.timedelta(days=ts.weekday()))
        weeks[week] = weeks.get(week, 0) + 1
    got: dict = {}
    for r in rows:
        got[r.week] = got.get(r.week, 0) + r.n_files
    assert got == weeks
    shares: dict = {}
    for r in rows:
        shares[r.week] = shares.get(r.week, 0.0) + r.share
        assert r.shift == pytest.approx(r.share - r.archive_share)
    assert all(v == pytest.approx(1.0) for v in shares.values())
    archive = {}
    for r in tree.folder_scored(spark, small_dir).select("cluster_id").collect():
        archive[r.cluster_id] = archive.get(r.cluster_id, 0) + 1
    n = sum(archive.values())
    assert all(r.archive_share == pytest.approx(archive.get(r.cluster_id, 0) / n) for r in rows)


def test_exemplars_are_the_nearest_documents(spark, small_dir):
    from topictree.plans import tree

    docs: dict = {}
    for r in tree.folder_scored(spark, small_dir).select("cluster_id", "subcluster_id", "uri", "sub_distance").collect():
        docs.setdefault((r.cluster_id, r.subcluster_id), []).append((r.sub_distance**0.5, r.uri))
    got: dict = {}
    for r in sorted(tree.topic_exemplars(spark, small_dir).collect(), key=lambda r: r.rank):
        got.setdefault((r.cluster_id, r.subcluster_id), []).append((r.distance, r.uri))
    assert got == {leaf: sorted(members)[:5] for leaf, members in docs.items()}


def test_drift_counts_every_dated_file_once(spark, small_dir):
    from topictree.plans import tree

    both = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("archive_files", "incoming_files")]
    dated = {r.file_id for t in both for r in t.where("modified_at IS NOT NULL").select("file_id").collect()}
    rows = tree.topic_drift_by_month(spark, small_dir).collect()
    assert sum(r.n_files for r in rows) == len(dated)
    months = {r.month: 0.0 for r in rows}
    for r in rows:
        months[r.month] += r.share
    assert all(v == pytest.approx(1.0) for v in months.values())


def test_the_fit_keeps_vectors_without_their_vocabulary(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(hierarchy, "cut_lineage", lambda df: kept.append(df.columns) or df)
    fit_hierarchy(_tokens(spark, [(i, ["alpha"] + ["beta"] * (i % 2)) for i in range(30)]), "doc_id")
    assert len(kept) == 2
    assert not {"terms", "idf", "tf", "dim"} & {c for columns in kept for c in columns}


def test_versions_of_a_file_are_compared_without_their_tokens(spark, small_dir, capsys):
    from topictree.plans import corpus, tree

    tree.folder_tokens(corpus.archive_files(spark, small_dir), ["the"]).explain()
    compared = [line for line in capsys.readouterr().out.splitlines() if "max_by" in line]
    assert compared
    assert not any("filtered" in line for line in compared)


def test_rounds_read_the_documents_in_one_task_per_core(spark, monkeypatch):
    parts = []
    packed = kmeans._packed
    monkeypatch.setattr(kmeans, "_packed", lambda data, node: parts.append(data.rdd.getNumPartitions()) or packed(data, node))
    rows = [(i, [f"w{i % 3}", "x"]) for i in range(60)]
    fit_hierarchy(_tokens(spark, rows).repartition(23), "doc_id")
    assert parts == [spark.sparkContext.defaultParallelism] * 2
