"""Cleaning, tokenizing and stop-word removal on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topictree.functions.paths import extension, file_name, is_compressed, is_hidden, scheme
from topictree.functions.text import clean_text, collapse_whitespace, drop_short_words, joined_tokens, lowercase_text
from topictree.functions.text import remove_stop_words, split_tokens, strip_non_alpha, tokenize

STOPS = ["the", "and", "a", "of", "don't", "in"]

# (raw text, cleaned text, tokens after stop words)
CASES = [
    ("MetaCost: A General Method", "metacost  general method", ["metacost", "", "general", "method"]),
    ("Density-Based Indexing", "densitybased indexing", ["densitybased", "indexing"]),
    ("A Study of Support Vectors", " study  support vectors", ["", "study", "", "support", "vectors"]),
    ("The rules and the rules", "the rules and the rules", ["rules", "rules"]),
    ("Don't use k-means++ in 1999!", "dont use kmeans  ", ["dont", "use", "kmeans"]),
    ("Über café naïve", "ber caf nave", ["ber", "caf", "nave"]),
    ("one\t\ttwo\r\nthree", "one two three", ["one", "two", "three"]),
    ("aaa\u00a0bbb", "aaabbb", ["aaabbb"]),
    ("aaa\u000bbbb", "aaa bbb", ["aaa", "bbb"]),
    ("42", "", [""]),
    ("a b", " ", []),
    ("", "", [""]),
    (None, "", [""]),
    ("İstanbul İS", "istanbul ", ["istanbul"]),
]


@pytest.fixture(scope="module")
def cleaned_rows(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "id int, text string")
    out = df.select(
        "id",
        clean_text("text").alias("cleaned"),
        remove_stop_words(tokenize(clean_text("text")), STOPS).alias("filtered"),
    )
    return {r.id: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cleaning_and_tokens(cleaned_rows, i):
    _, cleaned, filtered = CASES[i]
    assert cleaned_rows[i].cleaned == cleaned
    assert cleaned_rows[i].filtered == filtered


def test_tokens_rejoin_to_trimmed_text(spark):
    df = spark.createDataFrame([(" ab  cde fgh  ",), ("xyz",)], "t string")
    rows = df.select(tokenize("t").alias("w"), F.rtrim("t").alias("r")).collect()
    for r in rows:
        assert " ".join(r.w) == r.r


def test_path_parts(spark):
    df = spark.createDataFrame(
        [
            ("file:/srv/a/2021/doc-1f.txt.gz",),
            ("s3a://b/x/.profile",),
            ("hdfs://h:8020/a/_tmp%20copy.TXT",),
            ("file:///m/r/2020/misc/old/plain",),
        ],
        "uri string",
    )
    rows = df.select(
        scheme("uri"), file_name("uri"), extension("uri"), is_hidden("uri"), is_compressed("uri")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("file", "doc-1f.txt.gz", "gz", False, True),
        ("s3a", ".profile", "", True, False),
        ("hdfs", "_tmp%20copy.TXT", "txt", True, False),
        ("file", "plain", "", False, False),
    ]


def test_cleaning_at_once_equals_the_four_steps_for_every_character(spark):
    codes = spark.range(1, 0x11000).where("id not between 55296 and 57343")
    texts = codes.select(F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')").alias("c"))
    texts = texts.select(F.concat(F.lit("Ab "), "c", F.lit("cd "), "c", F.lit(" "), "c", "c", F.lit("e f"), "c").alias("t"))
    steps = drop_short_words(strip_non_alpha(collapse_whitespace(lowercase_text("t"))))
    cleaned = texts.select("t", clean_text("t").alias("at_once"), steps.alias("in_steps"))
    assert cleaned.where("at_once != in_steps").collect() == []


def test_joined_tokens_come_back_as_they_were(spark):
    texts = ["", " ", "   ", "the", "the and", " study  of vectors  ", "one", "the one  the"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        remove_stop_words(tokenize("t"), STOPS).alias("tokens"), split_tokens(joined_tokens("t", STOPS)).alias("back")
    ).collect()
    assert [r.back for r in rows] == [r.tokens for r in rows]
