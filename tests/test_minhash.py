"""Near-duplicate pairs by MinHash against a brute-force comparison of every pair."""

from __future__ import annotations

import itertools

import numpy as np
from topictree.plans.corpus import near_duplicate_minhash


def _brute_force(sets: dict[str, set[str]], threshold: float) -> dict[tuple[str, str], float]:
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_job_finds_every_close_pair_of_the_corpus(spark, small_dir):
    from topictree.sources.files import read_table, read_text_corpus
    from topictree.functions.text import clean_text, distinct_nonempty_tokens, tokenize

    corpus = read_text_corpus(read_table(spark, small_dir, "archive_files"))
    docs = corpus.select("doc_id", distinct_nonempty_tokens(tokenize(clean_text("text"))).alias("t")).collect()
    sets = {r.doc_id: set(r.t) for r in docs if len(r.t) >= 5}
    truth = _brute_force(sets, 0.7)
    got = {(r.doc_a, r.doc_b): r.similarity for r in near_duplicate_minhash(spark, small_dir).collect()}
    for pair, j in truth.items():
        if j >= 0.9:
            assert pair in got
    for pair, s in got.items():
        assert pair in truth and abs(s - truth[pair]) <= 0.1 and s >= 0.8
