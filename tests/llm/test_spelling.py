"""Spelling variants against a comparison of every pair of words."""

import random

from topictree.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """Whether one edit turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compared(counts, times=10):
    rows, forms = {}, {}
    for word, n in counts.items():
        around = sorted((-counts[v], v) for v in counts if near(word, v))
        form = around[0] if around and -around[0][0] >= times * n else None
        forms[word] = form and form[1]
        rows[word] = (n, len(around), form and form[1], form and -form[0])

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {word: (*row, root(word)) for word, row in rows.items()}


def built_words():
    """Made-up words of few letters, with slips of slips, repeated letters and equal counts."""
    draw = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choice("abcé") for _ in range(draw.randrange(7, 12)))
        n = draw.choice([2000, 200, 30])
        for _ in range(12):
            counts[word] = counts.get(word, 0) + n
            i, letter = draw.randrange(len(word)), draw.choice("abcéÿ")
            word = draw.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            n = max(1, n // draw.choice([1, 10, 11]))
    counts |= {"aaaaaaaa": 5, "aaaaaaaaa": 50, "aaaaaaa": 2, "b" * 300: 2, "b" * 299 + "c": 20, "b" * 299: 3, "c" * 5000: 3, "d" * 32: 2, "d" * 33: 40, "zzzzzz": 9}
    return counts


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = built_words()
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    rows = rows.selectExpr("word", "explode(sequence(1, times)) AS N")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(rows).collect()}
    assert got == compared({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})


def test_runs_of_letters(spark):
    texts = [("Straße, ÉTÉ\x00it's x2y ÷ ñandúła",), (None,), ("",), ("1 2",)]
    rows = spark.createDataFrame(texts, "text string")
    got = [r[0] for r in rows.select(letter_runs(rows.text)).collect()]
    assert got == [["straße", "ÉtÉ", "it", "s", "x", "y", "÷", "ñandú", "a"], [], [], []]


def test_no_words(spark):
    for rows in ([], [(None,)], [("onceonly",)]):
        assert spelling_variants(spark.createDataFrame(rows, "word string")).collect() == []
