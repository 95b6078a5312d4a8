"""PPM and word likelihoods against a plain trie in Python."""

import re
from collections import Counter, defaultdict
from math import isclose, log10

from topictree.llm.likelihood import ORDER, score_texts

TEXTS = [
    ("The cat sat on the mat.", True),
    ("the cat ate the rat", True),
    ("THE CAT SAT", False),
    ("Übergröße \U0001f600 zzz", False),
    (None, True),
    ("", False),
    ("the cat ate the rat", True),
    ("a\tb\n\x0b c " * 3000, False),
]
SCHEMA = "doc_id long, text string, learn boolean, KEY string"
END = 255


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def scored(texts):
    """(tokens, known tokens, word score, PPM score) of each text."""
    trie, words = defaultdict(Counter), Counter()
    for text, learn in texts:
        if learn:
            data = [END] * ORDER + list(lower(text).encode()) + [END]
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    trie[tuple(data[i - k : i])][data[i]] += 1
            words.update([*re.findall("[^\x20\x09-\x0d]+", lower(text)), None])

    def byte(context, symbol):
        value, ruled_out = 0.0, set()
        for k in range(ORDER, -1, -1):
            seen = {s: n for s, n in trie[context[ORDER - k :]].items() if s not in ruled_out}
            weight = sum(seen.values()) + len(seen)
            if symbol in seen:
                return value + log10(seen[symbol] / weight)
            if seen:
                value += log10(len(seen) / weight)
            ruled_out |= set(seen)
        return value - log10(257 - len(ruled_out))

    for text, _ in texts:
        data = [END] * ORDER + list(lower(text).encode()) + [END]
        ppm = sum(byte(tuple(data[i - ORDER : i]), data[i]) for i in range(ORDER, len(data)))
        tokens = [*re.findall("[^\x20\x09-\x0d]+", lower(text)), None]
        base = sum(log10((words[t] + 1) / (words.total() + len(words) + 1)) for t in tokens)
        yield len(tokens), sum(words[t] > 0 for t in tokens), base, ppm


def check(spark, texts):
    rows = score_texts(spark.createDataFrame([(i, t, learn, "") for i, (t, learn) in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    want = list(scored(texts))
    for r in rows:
        n_tokens, n_known, base, ppm = want[r.doc_id]
        assert (r.n_tokens, r.n_known) == (n_tokens, n_known)
        assert isclose(r.base_score, base, rel_tol=1e-9) and isclose(r.score, ppm, rel_tol=1e-9)


def test_scores_equal_a_plain_trie(spark):
    check(spark, TEXTS)


def test_nothing_learned_and_nothing_to_score(spark):
    check(spark, [("abc", False), (None, False)])
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
