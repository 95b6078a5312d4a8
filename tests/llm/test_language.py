"""Languages of texts that the model has not seen."""

import random

from topictree.llm.language import fit_languages, identify_languages

# Common words, put together at random for the test.
WORDS = {
    "en": "the of and with that have this from they would there their about which when people could other than house",
    "de": "der die und mit das nicht sich auch nach wird einer haben über werden schon zwischen können gegen jahre haus",
    "fr": "les des une dans pour que qui avec sont mais comme nous vous cette être après sans même années maison",
    "es": "los las una para que con por como pero sus este entre cuando muy sobre también hasta hay donde años casa",
}
SCHEMA = "doc_id long, text string, lang string, SCORE string"


def texts(seed):
    draw = random.Random(seed)
    return [
        (seed * 1000 + i, " ".join(draw.choices(WORDS[lang].split(), k=draw.randrange(5, 40))).title(), lang, "")
        for i, lang in enumerate(list(WORDS) * 60)
    ]


def test_new_texts_and_odd_ones(spark):
    odd = [(None, None), ("", None), ("123 ... \n", None), ("the people " * 100_000, "en"), ("und " * 3 + "nicht sich auch", "de")]
    odd = [(i, text, lang, "") for i, (text, lang) in enumerate(odd)]
    model = fit_languages(spark.createDataFrame(texts(1) + odd[:3], SCHEMA))
    new = texts(2) + odd
    got = identify_languages(spark.createDataFrame(new, SCHEMA), model)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r.doc_id: r for r in got.collect()}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"]
    right = sum(got[doc_id].lang_pred == lang for doc_id, _, lang, _ in texts(2))
    assert right >= 0.97 * 240


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None, "")], SCHEMA)
    assert identify_languages(docs, fit_languages(docs)).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).collect() == []
