"""Jobs follow their input: grown and rewritten tables are read whole, and earlier results stay readable."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import data_root, normalised

from topictree.plans import corpus, tree
from topictree.streaming import incoming


@pytest.fixture()
def growing(tmp_path):
    """A folder with a few archived and incoming files, and a function that makes a table longer."""
    source = data_root() / "sf0.001"
    for table in ("archives", "stop_words"):
        shutil.copy(source / f"{table}.parquet", tmp_path)

    def grow(table: str, rows: int) -> None:
        pq.write_table(pq.read_table(source / f"{table}.parquet").slice(0, rows), tmp_path / f"{table}.parquet")

    grow("archive_files", 4)
    grow("incoming_files", 3)
    return tmp_path, grow


def uris(df) -> list[str]:
    return sorted(r.uri for r in df.select("uri").collect())


def visible(spark, folder: Path) -> list[str]:
    return sorted(r.doc_id for r in corpus.read_text_corpus(spark, str(folder)).collect())


def test_trees_follow_a_growing_archive(spark, growing):
    folder, grow = growing
    first = tree.cluster_text_files(spark, str(folder))
    assert uris(first) == visible(spark, folder)
    merged = uris(tree.refit_hierarchy_on_merged(spark, str(folder)))
    before = uris(first)
    grow("archive_files", 9)
    assert uris(tree.cluster_text_files(spark, str(folder))) == visible(spark, folder) != before
    assert len(uris(tree.refit_hierarchy_on_merged(spark, str(folder)))) > len(merged)
    assert uris(first) == before


def test_other_settings_give_another_tree(spark, growing, monkeypatch):
    folder, _ = growing
    assert tree.level1_centroids(spark, str(folder)).count() == 0  # no term is in ten of four files
    monkeypatch.setattr(tree, "LEVEL1", replace(tree.LEVEL1, vocab_size=7, min_df=1))
    assert tree.level1_centroids(spark, str(folder)).select("term").distinct().count() == 7


def test_a_tree_without_terms_can_be_saved_and_used(spark, growing):
    folder, _ = growing
    assert tree.save_level2_models(spark, str(folder)).collect() == []
    placed = tree.assign_with_saved_model(spark, str(folder)).collect()
    assert {r.file_id for r in placed} == {r.file_id for r in spark.read.parquet(f"{folder}/incoming_files.parquet").collect()}


def test_new_files_are_placed_without_another_fit(spark, growing, monkeypatch):
    folder, grow = growing
    tree.assign_with_saved_model(spark, str(folder)).collect()
    monkeypatch.setattr(tree, "_MODELS", {})  # as in a new session
    monkeypatch.setattr(tree, "fit_hierarchy", None)
    grow("incoming_files", 6)
    assert tree.assign_with_saved_model(spark, str(folder)).count() > 3


def test_earlier_merges_stay_readable(spark, growing):
    folder, grow = growing
    first = corpus.merge_incoming_files(spark, str(folder))
    rows = normalised(first.collect())
    again = corpus.merge_incoming_files(spark, str(folder))
    grow("incoming_files", 8)
    more = corpus.merge_incoming_files(spark, str(folder))
    assert normalised(first.collect()) == normalised(again.collect()) == rows
    assert more.count() > len(rows)


def test_streams_read_a_rewritten_table(spark, growing):
    folder, grow = growing
    for rows in (3, 12):
        grow("incoming_files", rows)
        files = spark.read.parquet(f"{folder}/incoming_files.parquet")
        ids = {r.file_id for r in files.select("file_id").collect()}
        for job in (incoming.stream_quarantine_incoming, incoming.stream_assign_incoming):
            assert sorted(r.file_id for r in job(spark, str(folder)).collect()) == sorted(ids)
        assert sum(r.n_files for r in incoming.daily_ingest_counts(spark, str(folder)).collect()) == len(ids)
        merged = incoming.stream_merge_incoming(spark, str(folder))
        assert normalised(merged.collect()) == normalised(corpus.merge_incoming_files(spark, str(folder)).collect())


def test_a_merge_stopped_within_a_batch_goes_on(spark, growing, monkeypatch):
    folder, _ = growing
    write = incoming._write_batch_partition

    def stopped(df, path, batch_id):
        write(df, path, batch_id)
        raise RuntimeError("stopped after writing")

    with monkeypatch.context() as m:
        m.setattr(incoming, "_write_batch_partition", stopped)
        with pytest.raises(Exception, match="stopped after writing"):
            incoming.stream_merge_incoming(spark, str(folder))
    merged = incoming.stream_merge_incoming(spark, str(folder))
    assert normalised(merged.collect()) == normalised(corpus.merge_incoming_files(spark, str(folder)).collect())
