"""Benchmark items are found again, also with other values, and clean texts are left alone."""

from topictree.llm.decontamination import find_leaks, remove_leaks

# Exercises made up for the test.
ITEM = (
    "At the market in Berlin a farmer sells 12 kg of pears to Anna and 12 kg of plums to Peter. "
    "How many kg of fruit does the farmer sell before he drives home to his village?"
)
OTHER_VALUES = ITEM.replace("12", "3.5").replace("kg", "lb").replace("Anna", "Ines").replace("Berlin", "Oslo")
MIXED_VALUES = ITEM.replace("12", "30", 1).replace("12", "41")
CLEAN = "The farmer drove home to his village and told everybody about the market, the pears and the plums."
DOCS = [
    (1, ITEM, "a"),
    (2, "Some words before. " + OTHER_VALUES + "\nAnd some behind it.", "b"),
    (3, CLEAN, "c"),
    (4, None, "d"),
    (5, "", "e"),
    (5, "", "e"),
    (6, "word " * 50_000 + ITEM, "f"),
    (7, ITEM[: len(ITEM) // 3], "g"),
]
SCHEMA = "doc_id long, text string, KEY string"


def tables(spark):
    items = spark.createDataFrame(
        [(10, ITEM), (10, ITEM), (11, "Two words"), (12, None), (13, "")], "item_id long, text string"
    )
    return spark.createDataFrame(DOCS, SCHEMA), items


def test_items_are_found_in_every_form(spark):
    docs, items = tables(spark)
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 10), (2, 10), (6, 10)]


def test_a_value_stands_for_one_value_only(spark):
    _, items = tables(spark)
    longer = MIXED_VALUES.replace("to Anna and", "to Anna today and")
    docs = [(1, MIXED_VALUES, ""), (2, longer, ""), (3, ITEM.replace("to Anna and", "to Anna today and"), "")]
    # Two copies with different values don't contradict each other.
    docs += [(4, f"{OTHER_VALUES} {ITEM.replace('12', '77')}", "")]
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), items).collect()
    assert sorted(r.doc_id for r in found) == [3, 4]


def test_one_edited_value_does_not_hide_a_copy(spark):
    # A passage made up for the test, with a name and a year that return.
    told = "walks along the river|buys bread for her aunt|writes a long letter home|paints the old garden gate".split("|")
    passage = " ".join(f"On that morning in 1987 our friend Anna {t} and then sings." for t in told)
    copies = [
        passage.replace("Anna", "Anne", 1),
        passage.replace("1987", "1978", 1),
        passage.replace("Anna", "Ines").replace("Ines", "Inez", 1),
    ]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = {r.doc_id: r.coverage for r in find_leaks(docs, items).collect()}
    assert sorted(found) == [0, 1, 2]
    assert min(found[0], found[1]) > 0.95


def test_items_without_enough_literal_words_are_found_word_by_word(spark):
    # Items made up for the test.
    texts = ["Compute 3 x 4 + 5 x 6", "Anna, Peter, Ines, Paul, Maria, Jonas", "2 3 5 7 11 13 17 19", "Name the capital"]
    docs = [(i, f"Some words before it. {t}. And some behind it, twice: {t}") for i, t in enumerate(texts)]
    docs += [(10, texts[0].replace("5", "8")), (11, "Peter, Anna, Ines, Paul, Maria, Jonas"), (12, "Name a capital"), (13, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate([*texts, "", None])), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.coverage) for r in find_leaks(docs, items).collect())
    assert found == [(i, i, 1.0) for i in range(len(texts))]


def test_only_leaking_documents_go(spark):
    docs, items = tables(spark)
    kept = remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 5, 7]
    assert remove_leaks(docs, items.limit(0)).count() == len(DOCS)
    assert remove_leaks(docs.limit(0), items).collect() == []


def test_short_answers_remove_nothing(spark):
    docs, _ = tables(spark)
    answers = spark.createDataFrame([(1, "The"), (2, " farmer drove\thome ")], "item_id long, text string")
    assert find_leaks(docs, answers).count() > 0
    assert remove_leaks(docs, answers).count() == len(DOCS)
    assert remove_leaks(docs, answers, least_words=3).count() == len(DOCS) - 1
