"""Edits between versions and surging terms against plain computations."""

import itertools
import random
from math import log

import numpy as np
import pytest

from topictree.operators.edits import changed_lines, text_lines


def common(a, b):
    """The length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def is_rest(part, whole, left_out):
    """Whether ``whole`` can be dealt, in order, into ``part`` and ``left_out``."""
    ways = {(0, 0)}
    for x in whole:
        ways = {(i + 1, j) for i, j in ways if i < len(part) and part[i] == x} | {
            (i, j + 1) for i, j in ways if j < len(left_out) and left_out[j] == x
        }
    return (len(part), len(left_out)) in ways


def test_lines_end_at_breaks():
    assert [text_lines(t) for t in (None, "", "\n", "a\r\nb", "a\n", "a\n\n", "a\rb")] == [
        [], [], [""], ["a", "b"], ["a"], ["a", ""], ["a\rb"],
    ]


def test_as_many_lines_as_possible_are_kept():
    draw = random.Random(1)
    for _ in range(1500):
        old, new = ([draw.choice("abcdef") for _ in range(draw.randrange(14))] for _ in range(2))
        removed, added = changed_lines("\n".join([*old, ""]), "\r\n".join([*new, ""]))
        kept = common(old, new)
        assert (len(removed), len(added)) == (len(old) - kept, len(new) - kept)
        assert any(
            is_rest(list(way), old, removed) and is_rest(list(way), new, added) for way in itertools.combinations(old, kept)
        )
