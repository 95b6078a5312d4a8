"""Vector codes against k-means that computes every distance."""

import random

import numpy as np

from topictree.llm.compression import ENTRIES, compress_vectors, nearest_entries

SCHEMA = "vec_id long, label int, embedding array<float>, CODES string"


def compared(vectors):
    """Codes, errors and codebooks of (vec_id, numbers), in order."""
    numbers = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 1024).astype(int)
    first = sorted({i: n for (i, _), n in reversed(list(zip(vectors, numbers.tolist())))}.items())[:ENTRIES]
    codes, errors, books = [], 0, []
    for points, entries in zip(np.split(numbers, 4, axis=1), np.split(np.array([n for _, n in first]), 4, axis=1)):
        for turn in range(5):
            squares = ((points[:, None] - entries) ** 2).sum(-1)
            nearest = squares.argmin(1)
            if turn < 4:
                for k in set(nearest):
                    entries[k] = points[nearest == k].sum(0) // (nearest == k).sum()
        codes.append(nearest)
        errors = errors + squares.min(1)
        books.append(entries)
    return np.stack(codes, 1).tolist(), errors.tolist(), np.stack(books)


def check(spark, vectors, extra=()):
    rows = [(i, i % 3 if i % 5 else None, v, "") for i, v in vectors]
    table = spark.createDataFrame(rows + [(9, 1, v, "") for v in extra], SCHEMA).repartition(5)
    coded, codebooks = compress_vectors(table)
    codes, errors, books = compared(vectors)
    assert sorted((r.vec_id, list(r.codes), r.error) for r in coded.collect()) == sorted(
        (i, c, e) for (i, _), c, e in zip(vectors, codes, errors)
    )
    assert np.array_equal(codebooks, books)


def test_codes_equal_those_of_all_distances(spark):
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(40)]
    vectors = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)]) for i in range(3, 700)]
    vectors += [(5000 + i, vectors[7][1]) for i in range(50)] + [vectors[0]] * 3
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [1.0] * 11 + [float("-inf")], [1.0] * 5]
    check(spark, vectors, odd)


def test_few_vectors_and_none(spark):
    check(spark, [(4, [0.5, -0.5, 2.0, 70.0]), (2, [0.5, -0.5, 2.0, -70.0]), (7, [0.0] * 4)])
    coded, _ = compress_vectors(spark.createDataFrame([(1, 1, None, "")], SCHEMA))
    assert coded.collect() == []


def test_huge_components_stay_exact_and_ties_go_to_the_first_entry():
    entries = np.array([[4, 0], [0, 0], [4, 0], [1 << 26, 0]])
    points = np.array([[2, 0], [4, 0], [1 << 26, 3]])
    found, squares = nearest_entries(points, entries, np.array([1, 2, 1]))
    assert found.tolist() == [0, 0, 3] and squares.tolist() == [4, 0, 9]
