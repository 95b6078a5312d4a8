"""Column functions that turn raw file text into tokens.

Cleaning has four steps in a fixed order: lower-case, collapse white space,
delete everything but ``a-z`` and space, then delete words of one or two letters.
Each step is a built-in Spark expression of its own; :func:`clean_text` takes all
four at once over the bytes of many texts, which is many times faster than one
regular expression after the other.
Characters are deleted rather than replaced, so ``Density-Based`` becomes
``densitybased``; white space is collapsed before the deletions, so leading and
double spaces survive and later become empty tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's \s matches: space, tab, LF, vertical tab, form feed, CR.
# U+00A0 (no-break space) is deliberately not white space here.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
NOT_LOWER_LETTER_OR_SPACE = r"[^a-z ]"
SHORT_WORD = r"\b[a-z]{1,2}\b"

# The only capitals outside ASCII whose lower case has a letter of a-z.
FOREIGN_CAPITALS = {"\u0130": "i", "\u212a": "k"}
# What a byte becomes in a cleaned text; 0 is left out, and END closes each text for the time being.
END, SPACE = 1, ord(" ")
CLEANED_BYTE = np.zeros(256, np.uint8)
CLEANED_BYTE[ord("A") : ord("Z") + 1] = CLEANED_BYTE[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
CLEANED_BYTE[list(b" \t\n\x0b\f\r")] = SPACE
# Texts are cleaned in slices of about this size, which bounds the memory.
SLICE_BYTES = 1 << 22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase_text(text: Column | str) -> Column:
    """Step 1: full Unicode lower-casing ('İ' becomes 'i' plus a combining dot)."""
    return F.lower(_col(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Step 2: each run of white space becomes one space."""
    return F.regexp_replace(_col(text), WHITESPACE_RUN, " ")


def strip_non_alpha(text: Column | str) -> Column:
    """Step 3: delete every character other than a-z and space."""
    return F.regexp_replace(_col(text), NOT_LOWER_LETTER_OR_SPACE, "")


def drop_short_words(text: Column | str) -> Column:
    """Step 4: delete each maximal run of one or two letters, keeping its spaces."""
    return F.regexp_replace(_col(text), SHORT_WORD, "")


def _clean_slice(texts: pa.Array) -> pa.Array:
    for capital, small in FOREIGN_CAPITALS.items():
        texts = pc.replace_substring(texts, capital, small)
    none, end = (pa.scalar(value, pa.large_string()) for value in ("", "|"))
    closed = pc.binary_join_element_wise(texts.cast(pa.large_string()), none, end, null_handling="replace")
    _, offsets, data = closed.buffers()
    text = CLEANED_BYTE[np.frombuffer(data, np.uint8)]
    text[np.frombuffer(offsets, np.int64)[1 : len(texts) + 1] - 1] = END
    space = text == SPACE
    text[1:][space[1:] & space[:-1]] = 0
    text = text[text > 0]
    breaks = np.flatnonzero(text <= SPACE)
    letters = np.diff(breaks, prepend=-1) - 1
    text[breaks[(letters == 1) | (letters == 2)] - 1] = 0
    text[breaks[letters == 2] - 2] = 0
    text = text[text > 0]
    ends = np.flatnonzero(text == END) - np.arange(len(texts))
    places = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(places), pa.py_buffer(text[text != END]))


def clean_texts(texts: pa.Array) -> pa.Array:
    """The four cleaning steps over many texts; null reads as ''."""
    rows = max(1, len(texts) * SLICE_BYTES // max(texts.nbytes, 1))
    parts = [_clean_slice(texts.slice(i, rows)) for i in range(0, len(texts), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def clean_text(text: Column | str) -> Column:
    """The four cleaning steps in order; null text reads as ''."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return clean_texts(texts)

    return cleaned(_col(text))


def tokenize(cleaned: Column | str) -> Column:
    """Split cleaned text at every single space.

    Trailing spaces are removed first, so trailing empty tokens disappear while
    leading and inner ones stay.  '' gives [''] and all-space text gives [].
    """
    c = _col(cleaned)
    trimmed = F.rtrim(c)
    return F.when(
        (F.length(c) > 0) & (F.length(trimmed) == 0),
        F.array().cast("array<string>"),
    ).otherwise(F.split(trimmed, " ", -1))


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order, repeats and ''.

    The word list becomes a hashed set lookup inside the filter, so the cost per
    token does not grow with the list.
    """
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def _joined_tokens(cleaned: pa.Array, stops: pa.Array) -> pa.Array:
    trimmed = pc.ascii_rtrim(cleaned, " ")
    tokens = pc.split_pattern(trimmed, " ")
    # A text of spaces only has no tokens; an empty one has the empty token.
    blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(cleaned, ""))
    words = tokens.flatten()
    kept = pc.invert(pc.is_in(words, value_set=stops))
    places = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])[tokens.offsets.to_numpy() - tokens.offsets[0].as_py()]
    left = pa.ListArray.from_arrays(pa.array(places, pa.int32()), words.filter(kept))
    none = pc.or_(blank, pa.array(np.diff(places) == 0))
    return pc.if_else(none, None, pc.binary_join(left, " "))


def joined_tokens(cleaned: Column | str, stop_words: Iterable[str]) -> Column:
    """The tokens of cleaned text without stop words, joined by single spaces; null if there are none.

    One text takes a fraction of the memory of its tokens, so jobs that read the tokens
    several times keep this; :func:`split_tokens` gives the tokens back.
    """
    stops = pa.array(sorted(set(stop_words)), pa.string())

    @F.arrow_udf("string")
    def joined(texts: pa.Array) -> pa.Array:
        return _joined_tokens(texts, stops)

    return joined(_col(cleaned))


def split_tokens(joined: Column | str) -> Column:
    """The tokens that :func:`joined_tokens` has joined."""
    return F.coalesce(F.split(_col(joined), " ", -1), F.array().cast("array<string>"))


def distinct_nonempty_tokens(tokens: Column | str) -> Column:
    """The set of a document's non-empty tokens, as a sorted array."""
    return F.array_sort(F.array_distinct(F.filter(_col(tokens), lambda t: t != F.lit(""))))
