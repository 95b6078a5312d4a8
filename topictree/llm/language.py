"""Language identification by hierarchical discrimination.

A first linear classifier tells language families apart.  Within a family, where
languages are close, every pair of languages has a linear support vector machine
of its own, and the language that wins most of its pairs is chosen.  Texts are
seen as hashed counts of the two to four bytes that follow each other in words.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictree.llm.batches import joined, slices
from topictree.llm.columns import held_out, without
from topictree.llm.vectors import with_small
from topictree.session import cut_lineage

# Languages that are not listed form a family of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "pl", "cs", "sk", "sl"),
}
UNKNOWN = "und"
FEATURES = 4096
# Texts whose features are counted at once.
ROWS = 256
LETTER = regex.compile(r"\p{L}")
# ASCII bytes that are no letters only separate words.
_WORD_BYTE = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def family(lang: str) -> str:
    """The family of a language."""
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def features(raws: list[bytes]) -> np.ndarray:
    """One row of unit length per lower-case text."""
    data, starts = joined(raws)
    inside = _WORD_BYTE[data]
    codes = np.where(inside, data, 32).astype(np.uint32)
    doc = np.zeros(len(data), np.int64)
    doc[starts[1:]] = 1
    row = np.cumsum(doc) * FEATURES
    counts = np.zeros(len(raws) * FEATURES)
    gram = codes
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint32(257) + codes[n - 1 :]
        # A gram may begin or end with a separator but holds a letter next to it.
        kept = inside[1 : len(gram) + 1] if n > 2 else inside[: len(gram)] | inside[1 : len(gram) + 1]
        slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount((row[: len(gram)] + slot)[kept], minlength=len(counts))
    x = np.sqrt(counts.reshape(len(raws), FEATURES)).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """The weights of a linear support vector machine (squared hinge loss), by accelerated descent."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    # Both classes count the same.
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        missing = np.maximum(0, 1 - sign * (x @ ahead))
        gradient = penalty * ahead - 2 * x.T @ (share * sign * missing)
        after = ahead - gradient / (2 + penalty)  # rows have unit length
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """One machine per family, and one per pair of languages in a family."""

    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]
    members: dict[str, list[str]]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how sure its closest decision was."""
        names = sorted(self.families)
        if not names:
            return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        margins = np.stack([x @ self.families[f] for f in names], axis=1)
        chosen = margins.argmax(axis=1)
        lang, sure = np.empty(len(x), object), np.full(len(x), np.inf)
        if len(names) > 1:
            ranked = np.sort(margins, axis=1)
            sure = ranked[:, -1] - ranked[:, -2]
        for f, name in enumerate(names):
            rows, langs = np.flatnonzero(chosen == f), self.members[name]
            wins = np.zeros((len(rows), len(langs)))
            least = np.full((len(rows), len(langs)), np.inf)
            for a, b in combinations(range(len(langs)), 2):
                margin = x[rows] @ self.pairs[langs[a], langs[b]]
                # The margin only decides between languages with equally many wins.
                wins[:, a] += (margin > 0) + 1e-3 * np.tanh(margin)
                wins[:, b] += (margin <= 0) - 1e-3 * np.tanh(margin)
                least[:, a] = np.minimum(least[:, a], 2 * margin)
                least[:, b] = np.minimum(least[:, b], -2 * margin)
            best = wins.argmax(axis=1)
            lang[rows] = np.array(langs, object)[best]
            sure[rows] = np.minimum(sure[rows], least[np.arange(len(rows)), best])
        return lang, 1 / (1 + np.exp(-2 * np.clip(sure, -20, 20)))


def _model(langs: np.ndarray, texts: list[str]) -> LanguageModel:
    """The machines that tell the languages of some texts apart."""
    parts = [features(raws) for _, raws in slices([t.lower() for t in texts], ROWS)]
    x = np.concatenate([np.zeros((0, FEATURES), np.float32), *parts])
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        members.setdefault(family(lang), []).append(lang)
    of_family = np.array([family(lang) for lang in langs], object)
    pairs = {}
    for group in members.values():
        for a, b in combinations(group, 2):
            rows = (langs == a) | (langs == b)
            pairs[a, b] = fit_machine(x[rows], langs[rows] == a)
    return LanguageModel({f: fit_machine(x, of_family == f) for f in members}, pairs, members)


def fit_languages(docs: DataFrame, per_language: int = 800, most: int = 4800, longest: int = 20_000) -> LanguageModel:
    """Learn from the texts and non-null langs of ``docs``.

    At most ``per_language`` documents of each language and about ``most`` in all are
    used, chosen by hash among those of at most ``longest`` characters.
    """
    usable = docs.where(F.col("lang").isNotNull() & (F.length("text").between(1, longest)))
    counts = cut_lineage(usable.groupBy("lang").agg(F.count("*").alias("n")))
    each = max(1, min(per_language, most // max(1, counts.count())))
    # Few more than needed are ranked, however many documents a language has.
    draw = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    few = with_small(usable.select("doc_id", "lang"), counts, ["lang"]).where(draw * F.col("n") <= 1.5 * each + 20)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = few.withColumn("place", place).where(F.col("place") <= each)
    # A bounded number of ids, so the texts stay where they are.
    sample = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [pickle.dumps(_model(rows["lang"].to_numpy(object), list(rows["text"])))]})

    found = sample.select("lang", "text", F.lit(0).alias("all")).groupBy("all").applyInPandas(fit, "model binary").first()
    return pickle.loads(found["model"]) if found else LanguageModel({}, {}, {})


def with_letters(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter of any script."""

    @F.pandas_udf("boolean")
    def has_letter(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t is not None and LETTER.search(t) is not None).astype(bool)

    return docs.where(has_letter("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything
    if the model saw no language.  Input columns with these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = texts.map(lambda t: t is not None and LETTER.search(t) is not None).to_numpy(bool)
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = np.flatnonzero(known)
        for at, raws in slices([t.lower() for t in texts[known]], ROWS):
            lang[rows[at]], score[rows[at]] = model.predict(features(raws))
        return pd.DataFrame({"lang_pred": lang, "score": score})

    docs = without(docs, "lang_pred", "score")
    return docs.select(F.struct("*").alias("doc"), predict("text").alias("found")).select("doc.*", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"), 4)
    model = fit_languages(docs.where(~apart))
    return identify_languages(docs.select("doc_id", "text", apart.alias("held_out")), model).drop("text")
