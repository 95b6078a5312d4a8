"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The field weighs what a line and its two neighbours look
like, and how likely quality changes from one line to the next.  The probability of
each line being good, given the whole text, comes from the forward-backward
algorithm, and a document's quality is the mean over its lines, weighted by length.
The field learns from documents that are good or bad as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictree.llm.batches import joined, slices
from topictree.llm.columns import held_out, without

GOOD = 0.7

_CLASSES = {
    "upper": [65 <= b < 91 for b in range(256)],
    "lower": [97 <= b < 123 or b >= 128 for b in range(256)],
    "digit": [48 <= b < 58 for b in range(256)],
    "loud": [b in b"!?" for b in range(256)],
    "stop": [b in b".,;:'\"()-" for b in range(256)],
}
_CLASSES["other"] = [33 <= b < 127 and not any(c[b] for c in _CLASSES.values()) for b in range(256)]
_CLASSES = {name: np.array(flags) for name, flags in _CLASSES.items()}
_SPACE = np.array([b == 32 or 9 <= b < 14 for b in range(256)])
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes that begins at ``starts``."""
    offset = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    mixed = np.add.reduceat((data.astype(np.uint64) + np.uint64(7)) * _POWERS[offset % 256], starts)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _distinct(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind in its group."""
    _, first = np.unique(value + group.astype(np.uint64) * np.uint64(0x94D049BB133111EB), return_index=True)
    flags = np.zeros(len(value), bool)
    flags[first] = True
    return flags


def line_features(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, the bytes of each line, and the number of lines of each text."""
    data, texts = joined(raws)
    starts = np.concatenate([[0], np.flatnonzero(data == 10)[:-1] + 1])
    n_lines = np.diff(np.append(np.searchsorted(starts, texts), len(starts)))
    size = np.diff(np.append(starts, len(data)))
    per_line = {name: np.add.reduceat(flags[data], starts, dtype=np.int64) for name, flags in _CLASSES.items()}
    # Words, and how many pairs of neighbouring words are new in their line.
    space = _SPACE[data]
    heads = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    line_of = np.searchsorted(starts, heads, side="right") - 1
    words = np.bincount(line_of, minlength=len(starts))
    new_pairs = np.zeros(len(starts))
    if len(heads):
        word = _hashes(data, heads) if heads[0] == 0 else _hashes(data[heads[0] :], heads - heads[0])
        pair = word * np.uint64(3) + np.append(word[1:], np.uint64(0))
        new_pairs = np.bincount(line_of, _distinct(line_of, pair), minlength=len(starts))
    new_line = _distinct(np.repeat(np.arange(len(raws)), n_lines), _hashes(data, starts))
    count = np.maximum(words, 1)
    letters = np.maximum(per_line["upper"] + per_line["lower"], 1)
    x = np.stack(
        [
            per_line["upper"] / letters,
            np.minimum(per_line["digit"] / count, 3),
            np.minimum(per_line["loud"] / count, 3),
            np.minimum(per_line["stop"] / count, 3),
            np.minimum(per_line["other"] / count, 3),
            np.minimum(letters / count / 10, 3),
            np.where(words > 0, new_pairs / count, 1),
            ~new_line & (words > 0),
            np.log1p(words) / 5,
            words == 0,
        ],
        axis=1,
    )
    # Neighbours in the same text; a missing neighbour looks like the line itself.
    first = np.cumsum(n_lines) - n_lines
    last = first + n_lines - 1
    before, after = np.arange(len(x)) - 1, np.arange(len(x)) + 1
    before[first], after[last] = first, last
    return np.hstack([x, x[before], x[after], np.ones((len(x), 1))]), size, n_lines


def marginals(unary: np.ndarray, change: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``unary`` is the log odds of each line being good and ``change[a, b]`` the log weight
    of state b following a (0 bad, 1 good).  Returns the probability of each line being
    good, and the expected number of each kind of change over all texts.
    """
    order = np.argsort(-n_lines, kind="stable")
    first = (np.cumsum(n_lines) - n_lines)[order]
    longest = int(n_lines.max(initial=0))
    # Texts with more than t lines come first in this order.
    active = np.searchsorted(-n_lines[order], -np.arange(longest), side="left")
    emit = np.exp(np.stack([-unary / 2, unary / 2], axis=1) - np.abs(unary)[:, None] / 2)
    step = np.exp(change)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t in range(longest):
        at = first[: active[t]] + t
        value = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    changes = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[: active[t]] + t
        after = emit[at] * behind[at]
        both = ahead[at - 1][:, :, None] * step * after[:, None, :]
        changes += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        value = after @ step.T
        behind[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), changes


@dataclass(frozen=True)
class LineField:
    """Weights of the line features, and of quality changes between lines."""

    weights: np.ndarray
    change: np.ndarray

    def scores(self, raws: list[bytes]) -> np.ndarray:
        """The quality of each text, 0 to 1."""
        x, size, n_lines = line_features(raws)
        good, _ = marginals(np.clip(x @ self.weights, -60, 60), self.change, n_lines)
        text = np.repeat(np.arange(len(raws)), n_lines)
        return np.bincount(text, good * size, len(raws)) / np.bincount(text, size, len(raws))


def fit_field(texts: list[str], good: np.ndarray, penalty: float = 0.02, steps: int = 300) -> LineField:
    """Learn from whole texts that are good or bad, by gradient ascent on the likelihood (Adam)."""
    n_features = 31
    theta = np.zeros(n_features + 4)
    if len(texts):
        parts = [line_features(raws) for _, raws in slices(texts)]
        x, n_lines = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
        label = np.repeat(good.astype(int), n_lines)
        seen = np.zeros((2, 2))
        np.add.at(seen, (good.astype(int), good.astype(int)), n_lines - 1)
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            p, changes = marginals(np.clip(x @ theta[:n_features], -60, 60), theta[n_features:].reshape(2, 2), n_lines)
            slope = np.concatenate([x.T @ (label - p), (seen - changes).ravel()]) / len(texts) - penalty * theta
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:n_features], theta[n_features:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, longest: int = 200_000) -> LineField:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    At most ``per_class`` documents of each quality are used, chosen by hash, and of
    these only texts of at most ``longest`` characters.  Without labels every text
    scores 0.5.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = marked.withColumn("place", place).where(F.col("place") <= per_class).select("doc_id", "quality")
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()  # 2 * per_class ids
    return fit_field(list(sample["text"]), sample["quality"].to_numpy(int) == 1)


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.7 on).

    A null text counts as empty, which is one line without words.  Input columns with
    these names are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [field.scores(raws) for _, raws in slices(list(texts.fillna("")))]
        return pd.Series(np.concatenate([[], *parts]))

    return (
        without(docs, "score", "predicted")
        .withColumn("score", score("text"))
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a quarter of them is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    field = fit_quality(docs, labels.where(~held_out(F.col("doc_id"), 4)))
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4))
    return score_quality(docs, field).drop("text")
