"""Vocabulary, IDF, TF-IDF and topic labels on a hand-worked table."""

from __future__ import annotations

import math

import pytest

from topictree.operators.features import feature_rows, featurize, vocabulary_index
from topictree.operators.terms import fit_vocabulary, term_statistics
from topictree.operators.topics import rank_topic_terms, topic_labels
from topictree.plans.terms import corpus_features


@pytest.fixture(scope="module")
def tokens(spark):
    rows = [
        (1, ["apple"] * 9),
        (2, ["berry"] * 3 + ["cherry", ""]),
        (3, ["berry", "cherry", ""]),
        (4, ["cherry"]),
    ]
    return spark.createDataFrame(rows, "doc_id long, filtered array<string>")


def test_vocabulary_and_idf(tokens):
    vocab = {r.term: r for r in fit_vocabulary(tokens, vocab_size=10, min_df=2).collect()}
    assert set(vocab) == {"berry", "cherry", ""}
    assert [vocab[t].term_idx for t in ("berry", "cherry", "")] == [0, 1, 2]
    assert vocab["berry"].corpus_freq == 4 and vocab["berry"].doc_freq == 2
    assert vocab["cherry"].idf == pytest.approx(math.log(5 / 4))
    assert vocab[""].idf == pytest.approx(math.log(5 / 3))
    assert all(r.n_docs == 4 for r in vocab.values())


def test_tfidf_weights(tokens):
    vocab = fit_vocabulary(tokens, vocab_size=10, min_df=2)
    feats = featurize(tokens, vocabulary_index(vocab), keep=["doc_id"])
    rows = feature_rows(feats, ["doc_id"], empty_row=True).collect()
    got = {(r.doc_id, r.term): (r.tf, round(r.tfidf, 6)) for r in rows}
    assert got[(1, None)] == (0, 0.0)
    assert got[(2, "berry")] == (3, 1.532477)
    assert got[(2, "cherry")] == (1, 0.223144)
    assert got[(3, "")] == (1, 0.510826)
    assert got[(4, "cherry")] == (1, 0.223144)
    assert len(rows) == 8


def test_label_rarest_first(tokens):
    ranked = rank_topic_terms(fit_vocabulary(tokens, vocab_size=10, min_df=2))
    assert [r.term for r in ranked.orderBy("rank").collect()] == ["berry", "", "cherry"]
    label = topic_labels(tokens, vocab_size=10, min_df=2).collect()
    assert label[0].label == " berry  cherry"
    assert label[0].n_terms == 3 and label[0].n_docs == 4


def test_label_without_terms_is_empty(spark):
    df = spark.createDataFrame([(1, ["solo"])], "doc_id long, filtered array<string>")
    row = topic_labels(df).collect()[0]
    assert row.label == "" and row.n_terms == 0 and row.n_docs == 1


def test_grouped_statistics_equal_separate_runs(spark, tokens):
    both = tokens.selectExpr("doc_id % 2 AS g", "filtered")
    grouped = {(r.g, r.term): (r.corpus_freq, r.doc_freq) for r in term_statistics(both, ["g"]).collect()}
    for g in (0, 1):
        alone = term_statistics(both.where(f"g = {g}").drop("g")).collect()
        assert {(g, r.term): (r.corpus_freq, r.doc_freq) for r in alone} == {
            k: v for k, v in grouped.items() if k[0] == g
        }


def test_features_of_each_group_and_of_documents_without_tokens(spark):
    vocab = [("x", "b", 0, 2.0), ("x", "a", 1, 0.5), (None, "a", 0, 3.0)]
    index = vocabulary_index(spark.createDataFrame(vocab, "part string, term string, term_idx int, idf double"), ["part"])
    rows = [(1, "x", ["a", "b", "c", "a", None]), (2, None, ["a", "b"]), (3, "y", ["a"]), (4, "x", None), (5, "x", [])]
    docs = spark.createDataFrame(rows, "file_id long, part string, filtered array<string>")
    found = featurize(docs, index, by=["part"], keep=["file_id"]).collect()
    assert {r.file_id: (r.dim, r.term_idx, r.tf, r.w, r.norm2) for r in found} == {
        1: (2, [0, 1], [1, 2], [2.0, 1.0], 5.0),
        2: (1, [0], [1], [3.0], 9.0),
        3: (0, [], [], [], 0.0),
        4: (2, [], [], [], 0.0),
        5: (2, [], [], [], 0.0),
    }


def test_features_are_weighted_without_cleaning_the_texts_again(spark, tmp_path, capsys):
    files = spark.createDataFrame([(1, "Some words"), (1, "Some words"), (2, None)], "file_id long, content string")
    files.write.parquet(f"{tmp_path}/archive_files.parquet")
    spark.createDataFrame([("en", "the")], "lang string, word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    corpus_features(spark, str(tmp_path)).explain()
    assert "regexp_replace" not in capsys.readouterr().out
