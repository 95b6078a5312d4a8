"""Folders of text files, and topics followed from one tree to the next."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pytest
from conftest import data_root
from topictree.plans import corpus, tree
from topictree.sources.files import read_text_folder


def test_every_visible_file_of_a_folder_is_clustered(spark, tmp_path):
    texts = {f"{i}.txt": f"Topic{'abc'[i % 3]} wörter " * (i + 1) for i in range(12)}
    texts |= {"empty.txt": "", "with space %20.txt": "some words", "packed.txt.gz": "packed words", "none.txt.gz": ""}
    folder = tmp_path / "texts"
    folder.mkdir()
    for name, text in (texts | {"_hidden.txt": "x", ".hidden.txt": "x"}).items():
        (folder / name).write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    (folder / "below").mkdir()
    (folder / "below" / "deep.txt").write_text("not read")
    for _ in range(2):  # a second run replaces the model
        out = tree.cluster_text_folder(spark, str(folder), ["some"], str(tmp_path / "model"))
        assert {r.file_name: r.n_bytes for r in out.collect()} == {n: len(t.encode()) for n, t in texts.items()}
    assert spark.table("firstLevelTable").count() == len(texts)


def test_topics_are_followed_over_a_refit(spark):
    folder = str(data_root() / "sf0.001")
    old = {r.uri: r.cluster_id for r in tree.cluster_text_files(spark, folder).collect()}
    new = {r.uri: r.cluster_id for r in tree.refit_hierarchy_on_merged(spark, folder).collect()}
    rows = tree.continue_topics_after_refit(spark, folder).collect()
    expected = Counter((old.get(uri), cluster) for uri, cluster in new.items())
    assert {(r.old_cluster_id, r.new_cluster_id): r.n_files for r in rows} == expected
    old_sizes, new_sizes = Counter(old.values()), Counter(new.values())
    for r in rows:
        assert r.new_share == pytest.approx(r.n_files / new_sizes[r.new_cluster_id])
        if r.old_cluster_id is None:
            assert r.old_share is None and not r.continues
        else:
            assert r.old_share == pytest.approx(r.n_files / old_sizes[r.old_cluster_id])
    kept = [(r.old_cluster_id, r.new_cluster_id) for r in rows if r.continues]
    assert kept and len({a for a, _ in kept}) == len({b for _, b in kept}) == len(kept)


@pytest.mark.parametrize("job", [corpus.exact_duplicate_files, corpus.near_duplicate_files, corpus.file_version_history])
def test_no_text_is_shuffled_to_compare_files(spark, job):
    plan = job(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any(re.search(r"\bcontent#", line) for line in aggregates)


def test_a_folder_of_texts_is_listed_by_the_table_reader(spark, tmp_path):
    (tmp_path / "a.txt").write_text("some words")
    (tmp_path / "b c.txt").write_text("")
    texts = read_text_folder(spark, str(tmp_path))
    assert "binaryFile" in texts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id.rpartition("/")[2], r.text) for r in texts.collect()) == [("a.txt", "some words"), ("b c.txt", "")]
