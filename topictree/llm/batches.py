"""Cutting columns of texts into slices whose arrays fit into a task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 2000


def slices(texts: list[str], most: int = SLICE_TEXTS) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of at most ``most`` neighbouring texts as UTF-8, up to SLICE_BYTES unless a single text is longer."""
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        if held and (size + len(raw) > SLICE_BYTES or len(held) == most):
            yield slice(first, i), held
            first, size, held = i, 0, []
        held.append(raw)
        size += len(raw)
    if held:
        yield slice(first, len(texts)), held


def joined(raws: list[bytes], end: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by ``end``, and the place where each begins."""
    sizes = np.array([len(r) + len(end) for r in raws])
    return np.frombuffer(end.join([*raws, b""]), np.uint8), np.concatenate([[0], np.cumsum(sizes)[:-1]])


# What a byte adds to the hash of its word, with A-Z in lower case; white space adds nothing.
_ADDS = np.array([0 if b == 32 or 9 <= b < 14 else (b + 32 if 65 <= b < 91 else b) + 7 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64))}


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``, at least SLICE_BYTES of them kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + SLICE_TEXTS), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, with A-Z in lower case, and the number of words of each text."""
    data, texts = joined(raws)
    values = _ADDS[data]
    inside = values != 0
    heads = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        heads = np.append(0, heads)
    counts = np.diff(np.append(np.searchsorted(heads, texts), len(heads)))
    if not len(heads):
        return np.zeros(0, np.uint64), counts
    # Bytes count by their place in the whole array; dividing by the first one's power makes equal words equal.
    values *= _power(_BASE, len(values))
    inverse = _power(pow(_BASE, -1, 1 << 64), len(values))
    return mix(np.add.reduceat(values, heads) * inverse[heads]), counts


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Places:
    """Finds keys in a sorted array of different 64-bit keys that are spread evenly.

    The first bits of a key say where to begin, a few steps at most before its place.
    """

    def __init__(self, keys: np.ndarray) -> None:
        bits = min(28, len(keys).bit_length() + 1)
        self.keys, self.shift = keys, np.uint64(64 - bits)
        heads = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.first = np.searchsorted(keys, heads).astype(np.int32 if len(keys) < 1 << 31 else np.int64)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each key in ``wanted``, all of which must be there."""
        places = self.first[wanted >> self.shift]
        late = np.flatnonzero(self.keys[places] != wanted)
        while len(late):
            places[late] += 1
            late = late[self.keys[places[late]] != wanted[late]]
        return places
