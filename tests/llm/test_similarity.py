"""Near-duplicate classes against a comparison of every pair of texts."""

import random
import re

import numpy as np

from topictree.llm import similarity
from topictree.llm.similarity import keep_one_per_class, near_duplicate_classes, outline

SCHEMA = "doc_id long, text string, SET_ID string"


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compared(rows):
    """Each document's set size and the smallest doc_id that links lead to."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    root = {doc_id: doc_id for doc_id, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= 80 * len(s | t):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc_id: (len(s), find(doc_id)) for doc_id, s in sets}


def built_texts():
    """Texts made up of random words: copies with more and more changes, and a passage that many share."""
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(5000)}"
    texts = [None, "", " \t\n", "one", "One", "one two three", "a b c d e", "A b\nc d  e", "a b c d e f"]
    for n in (8, 20, 60, 300):
        for _ in range(6):
            words = [word() for _ in range(n)]
            for changes in range(8):
                texts.append(" ".join(words))
                words = list(words)
                words[draw.randrange(len(words))] = word()
                if changes % 3 == 2:
                    words = words[: -max(1, n // 30)]
    passage = [word() for _ in range(40)]
    for _ in range(150):
        texts.append(" ".join([word() for _ in range(draw.randrange(12))] + passage + [word() for _ in range(draw.randrange(6))]))
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rows = built_texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert got == compared(rows)


def test_one_of_each_class_stays_with_all_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (9, None, "c"), (7, "", "d")]
    kept = keep_one_per_class(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in kept) == [(2, text + " more", "b"), (7, "", "d"), (9, None, "c")]


def test_texts_that_share_a_doc_id_are_judged_apart(spark):
    text, unlike = (" ".join(f"{c}{i}" for i in range(50)) for c in "vw")
    rows = [(1, text, ""), (5, text + " more", ""), (5, unlike, ""), (None, unlike + " more", ""), (7, text, "")]
    rows += [(8, "a b c d e f g", ""), (8, "A b c d e f g", "")]
    kept = keep_one_per_class(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [(1, text), (5, unlike), (8, "a b c d e f g")]


def test_an_empty_table_has_no_classes(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_outlines_differ_in_no_more_places_than_their_sets():
    draw = np.random.default_rng(1)
    for n in (1, 7, 8, 40, 130, 2000):
        one = draw.integers(0, 1 << 63, n, dtype=np.uint64)
        for changed in (0, n // 8, n // 2):
            other = np.concatenate([one[changed:], draw.integers(0, 1 << 63, changed, dtype=np.uint64)])
            a, b = outline(one), outline(other)
            assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= 2 * changed


def test_a_large_group_of_texts_that_are_almost_similar_enough(spark):
    """Made-up texts that share a core and differ by a little more or less than a link allows."""
    draw = random.Random(8)
    core = [f"c{i}" for i in range(100)]
    texts = []
    for _ in range(120):
        words = list(core)
        for _ in range(draw.choice([1, 2, 3, 4])):
            words[draw.randrange(100)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect()}
    assert got == compared(rows)


def test_links_are_connected_in_few_jobs_and_alike_by_joins(spark, monkeypatch):
    draw = random.Random(5)
    ids = draw.sample(range(-(10**12), 10**12), 400)
    chains = [ids[i : i + 100] for i in range(0, 400, 100)]
    pairs = [(x, y) for chain in chains for x, y in zip(chain, chain[1:])] + [(ids[0], ids[0])]
    draw.shuffle(pairs)
    links = spark.createDataFrame(pairs, "a long, b long")
    want = {i: min(chain) for chain in chains for i in chain}

    spark.sparkContext.setJobGroup("connect", "links of four chains")
    found = {r.id: r.root for r in similarity.connect(links).collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == want
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("connect")) <= 6

    monkeypatch.setattr(similarity, "MAX_TASK_LINKS", 0)
    assert {r.id: r.root for r in similarity.connect(links).collect()} == want
    assert similarity.connect(links.where("a = b")).collect() == []


def test_packed_numbers_come_back_and_leave_zeros():
    numbers = np.sort(np.random.default_rng(2).integers(0, 1 << 32, 5000, dtype=np.uint32))
    packed = similarity.pack(numbers)
    assert (similarity.unpack(packed) == numbers).all()
    assert packed.endswith(bytes(5000))
    assert len(similarity.unpack(similarity.pack(numbers[:0]))) == 0
