"""What changed between two versions of a text, line by line."""

from __future__ import annotations

import re

import numpy as np

_LINE_END = re.compile("\r?\n")


def text_lines(text: str | None) -> list[str]:
    """The lines of a text; a final line break starts no further line, and null has none."""
    lines = _LINE_END.split(text or "")
    return lines if lines[-1] else lines[:-1]


def _shared(old: list[int], new: list[int]) -> np.ndarray:
    """How many items the first 0, 1, 2, ... of ``old`` have in common, in order, with all of ``new``."""
    places: dict[int, int] = {}
    for i, item in enumerate(old):
        places[item] = places.get(item, 0) | 1 << i
    size = len(old)
    # A zero bit marks an item with which one more is shared (bit-parallel longest common subsequence).
    row = full = (1 << size) - 1
    for item in new:
        hits = row & places.get(item, 0)
        row = (row + hits | row - hits) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little")[:size]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _match(old: list[int], new: list[int], at_old: int, at_new: int, pairs: list[tuple[int, int]]) -> None:
    """Add the pairs of a largest matching, halving ``new`` so that memory stays linear."""
    shorter, head, tail = min(len(old), len(new)), 0, 0
    while head < shorter and old[head] == new[head]:
        head += 1
    while tail < shorter - head and old[-1 - tail] == new[-1 - tail]:
        tail += 1
    pairs += [(at_old + i, at_new + i) for i in range(head)]
    pairs += [(at_old + len(old) - i, at_new + len(new) - i) for i in range(1, tail + 1)]
    old, new, at_old, at_new = old[head : len(old) - tail], new[head : len(new) - tail], at_old + head, at_new + head
    if not old or not new:
        return
    if len(new) == 1:
        if new[0] in old:
            pairs.append((at_old + old.index(new[0]), at_new))
        return
    half = len(new) // 2
    cut = int((_shared(old, new[:half]) + _shared(old[::-1], new[half:][::-1])[::-1]).argmax())
    _match(old[:cut], new[:half], at_old, at_new, pairs)
    _match(old[cut:], new[half:], at_old + cut, at_new + half, pairs)


def changed_lines(old: str | None, new: str | None) -> tuple[list[str], list[str]]:
    """The lines removed from ``old`` and added in ``new`` when as many as possible are kept in order."""
    before, after = text_lines(old), text_lines(new)
    numbers: dict[str, int] = {}
    a = [numbers.setdefault(line, len(numbers)) for line in before]
    b = [numbers.setdefault(line, len(numbers)) for line in after]
    # Lines that only one version has can't be kept; without them little is left to compare.
    in_a, in_b = set(a), set(b)
    from_a, from_b = [i for i, x in enumerate(a) if x in in_b], [i for i, x in enumerate(b) if x in in_a]
    pairs: list[tuple[int, int]] = []
    _match([a[i] for i in from_a], [b[i] for i in from_b], 0, 0, pairs)
    kept_a, kept_b = {from_a[i] for i, _ in pairs}, {from_b[i] for _, i in pairs}
    return [x for i, x in enumerate(before) if i not in kept_a], [x for i, x in enumerate(after) if i not in kept_b]
