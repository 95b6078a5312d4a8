"""The rule ledger against a plain Python count, and its policies."""

import re
from collections import Counter

import pytest

from topictree.llm import rules

PASSAGE = "one two three four five six seven eight nine"
# Texts made up for the test: repeated passages and lines, symbols, odd white space.
TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "word",
    PASSAGE,
    f"{PASSAGE} x {PASSAGE}",
    f"{PASSAGE}\n{PASSAGE}\n \n \nother line # $ <b>",
    "go " * 40,
    "a b c d \U0001f600 \x00 e\x1cf",
    " ".join(f"w{i}" for i in range(5000)) + " " + " ".join(f"w{i}" for i in range(100)),
]


def counted(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_WORDS string")


def test_measurements_equal_a_plain_count(docs):
    got = {r.doc_id: tuple(r)[1:6] for r in rules.measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: counted(t) for i, t in enumerate(TEXTS)}


def test_policies_and_ablations_follow_the_bits(docs):
    ledger = rules.rule_ledger(docs)
    rows = ledger.withColumn("ok", rules.passes("base")).collect()
    for r in rows:
        assert r.ok == (r.n_words >= 20 and 100 * r.n_repeat_words <= 30 * r.n_words)
    mask = rules.policy_mask("base")
    for r in rules.ablations(ledger, "base").collect():
        bit = 1 << [name for name, _ in rules.RULES].index(r.rule)
        assert r.n_failed == sum(bool(x.failed_rules & bit) for x in rows)
        assert r.n_only == sum(x.failed_rules & mask == bit for x in rows)


def test_an_empty_table_gives_an_empty_ledger(docs):
    assert rules.rule_ledger(docs.limit(0)).collect() == []
