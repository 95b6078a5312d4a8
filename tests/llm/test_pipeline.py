"""The stages that lead from documents to shards."""

from corpus_pipeline import keep_known_languages


def test_unlabelled_documents_stay(spark):
    texts = ["Plain words.", "Ein Satz.", "\u8a9e", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert keep_known_languages(spark, docs.limit(0), "").collect() == []
