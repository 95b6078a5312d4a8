"""Misspellings against a comparison of every pair of terms."""

import random

from topictree.plans.search import likely_misspellings


def one_slip(term):
    """Everything one slip away from a term of the letters used here."""
    cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in "abcd"}
    found |= {a + c + b for a, b in cuts for c in "abcd"} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found - {term}


def test_misspellings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    counts = {"".join(draw.choice("abcd") for _ in range(draw.randrange(1, 7))): draw.choice([1, 2, 3, 25, 30, 300]) for _ in range(400)}
    want = set()
    for term, n in counts.items():
        near = sorted((-counts[t], t) for t in one_slip(term) if t in counts)
        if near and -near[0][0] >= 10 * n:
            want.add((term, near[0][1], n, -near[0][0]))
    got = likely_misspellings(spark.createDataFrame(list(counts.items()), "term string, freq long")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
