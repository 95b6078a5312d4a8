"""Text likelihood by prediction by partial matching (PPM) over bytes.

A trie of byte contexts holds how often each byte followed each context of up to
four bytes.  A byte is predicted from its longest context.  If it never followed
that context, the model escapes to the context without its first byte, with the
probability that a new byte had there so far (method C), and leaves out the bytes
that the longer context already ruled out.

Spark counts the trie over all training texts and works out the probability of every
five bytes that occur anywhere.  Documents are then dealt into blocks of a few
megabytes.  Each block asks for the numbers it needs, so no task ever holds the
whole model.  The same way brings word counts, for a plain word model to compare to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.batches import Places, distinct, joined, mix, slices, word_hashes
from topictree.llm.columns import held_out
from topictree.session import cut_lineage

ORDER = 4
# Ends a text, and stands for the bytes before it; never part of UTF-8.
END = b"\xff"
SYMBOLS = 257
BLOCK_BYTES = 8_000_000
# Stands for the end of a text among the words.
END_WORD = np.uint64(0x5EED_0F_7E_57)
_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)


def byte_grams(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end of a text, the ORDER bytes before it and itself as one number.

    Also returns where each text begins.
    """
    data, starts = joined(raws, END * ORDER)
    n = len(data)
    # Eight bytes from every place on, of which the first five are kept, the last of them lowest.
    around = np.concatenate([np.full(ORDER, 255, np.uint8), _LOWER[data], np.zeros(7 - ORDER, np.uint8)])
    grams = np.ndarray(n, ">u8", around, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - ORDER))
    # Only the first end symbol behind a text is predicted; the others come before the next text.
    kept = np.ones(n, bool)
    for k in range(1, ORDER):
        kept[np.append(starts[1:], n) - k] = False
    return grams[kept], starts - np.arange(len(starts)) * (ORDER - 1)


def _keys(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte grams and where each text's begin, word hashes and how many each text has."""
    grams, starts = byte_grams(raws)
    words, counts = word_hashes(raws)
    return grams, starts, words, counts


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal keys."""
    keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def count_keys(docs: DataFrame) -> DataFrame:
    """How often words and byte grams occur in training texts: (word, key, n).

    ``docs`` has the columns text and learn.  Keys of other texts are listed with n = 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}
        for batch in batches:
            for learn, rows in batch.groupby("learn"):
                for _, raws in slices(list(rows["text"])):
                    grams, _, words, _ = _keys(raws)
                    words = np.concatenate([words, np.full(len(raws), END_WORD)])
                    for is_word, keys in ((True, words), (False, grams)):
                        keys, n = np.unique(keys, return_counts=True)
                        held[is_word].append((keys, n * int(learn)))
                        if len(held[is_word]) == 16:
                            held[is_word] = [_merge(held[is_word])]
        for is_word, parts in held.items():
            if parts:
                keys, n = _merge(parts)
                yield pd.DataFrame({"word": is_word, "key": keys.view(np.int64), "n": n})

    found = docs.select("learn", "text").mapInPandas(count, "word boolean, key long, n long")
    return found.groupBy("word", "key").agg(F.sum("n").alias("n"))


def _last(code: Column, n: int) -> Column:
    """The last ``n`` bytes of a gram."""
    return code.bitwiseAND((1 << 8 * n) - 1)


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """The log10 probability of each gram's last byte after the others: (key, value).

    ``grams`` has the columns key and n, the training count, which may be 0.
    """
    # followers[k]: how often each byte followed each context of k bytes.
    followers = {ORDER: grams.where("n > 0").select(F.col("key").alias("gram"), "n")}
    for k in range(ORDER - 1, -1, -1):
        followers[k] = followers[k + 1].groupBy(_last(F.col("gram"), k + 1).alias("gram")).agg(F.sum("n").alias("n"))
    followers = {k: f if k == ORDER else cut_lineage(f) for k, f in followers.items()}

    def contexts(k: int) -> DataFrame:
        # total, kinds: all and different bytes that followed; below: what they count after the next shorter context.
        rows = followers[k].select(F.shiftright("gram", 8).alias("context"), "n", _last(F.col("gram"), k).alias("shorter"))
        if k:
            less = followers[k - 1].select(F.col("gram").alias("shorter"), F.col("n").alias("below"))
            rows = rows.join(less, "shorter")
        else:
            rows = rows.withColumn("below", F.lit(0))
        return rows.groupBy("context").agg(
            F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("below").alias("below")
        )

    open_grams = grams.select("key", F.lit(0.0).alias("value"), F.lit(0).alias("ruled_out"), F.lit(0).alias("ruled_n"))
    results = []
    for k in range(ORDER, -1, -1):
        found = followers[k].withColumnRenamed("n", "count")
        around = contexts(k)
        if k < 2:  # at most 257 * 257 rows
            found, around = F.broadcast(found), F.broadcast(around)
        rows = open_grams.withColumn("gram", _last(F.col("key"), k + 1))
        rows = rows.withColumn("context", F.shiftright("gram", 8)).join(found, "gram", "left")
        rows = rows.join(around, "context", "left")
        kinds = F.coalesce("kinds", F.lit(0)) - F.col("ruled_out")
        weight = F.coalesce("total", F.lit(0)) - F.col("ruled_n") + kinds
        escape = F.when(kinds > 0, F.log10(kinds / weight)).otherwise(0.0)
        rows = cut_lineage(
            rows.select(
                "key",
                F.col("count").isNotNull().alias("done"),
                (F.col("value") + F.when(F.col("count").isNotNull(), F.log10(F.col("count") / weight)).otherwise(escape)).alias("value"),
                F.coalesce("kinds", F.lit(0)).alias("ruled_out"),
                F.coalesce("below", F.lit(0)).alias("ruled_n"),
            )
        )
        results.append(rows.where("done").select("key", "value"))
        open_grams = rows.where("NOT done").drop("done")
    # Bytes that no training text has share what is left equally.
    results.append(open_grams.select("key", F.col("value") - F.log10(SYMBOLS - F.col("ruled_out"))))
    probabilities = results[0]
    for more in results[1:]:
        probabilities = probabilities.union(more)
    return probabilities


def _asked(grams: np.ndarray) -> np.ndarray:
    """Grams as keys that are spread evenly and do not meet those of words."""
    return mix(grams + np.uint64(1 << 63))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text under a model learned from the rows where ``learn`` is true.

    Columns: doc_id, learn, n_tokens, n_known, train_tokens, base_score and score.
    ``score`` is the log10 probability of the text and its end under PPM, with A-Z in
    lower case.  ``base_score`` is that of its words and their end under add-one word
    frequencies; n_known counts words that training texts have.  Null texts count as
    empty.  If nothing was learned, all bytes are equally likely.  An empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    counts = cut_lineage(count_keys(docs))
    words = counts.where("word")
    train_tokens, kinds = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    blocks = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    part_bits = max(1, int(np.ceil(np.log2(blocks))))
    part_shift = np.uint64(64 - part_bits)

    @F.pandas_udf("long")
    def gram_key(grams: pd.Series) -> pd.Series:
        return pd.Series(_asked(grams.to_numpy(np.int64).view(np.uint64)).view(np.int64))

    model = words.select("key", F.col("n").cast("double").alias("value")).union(
        gram_probabilities(counts.where("NOT word").select("key", "n")).select(gram_key("key"), "value")
    )
    model = model.withColumn("part", F.shiftrightunsigned("key", 64 - part_bits))
    texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def wanted(block: pd.DataFrame) -> np.ndarray:
        found = [np.full(1, END_WORD)]
        for _, raws in slices(list(block["text"])):
            grams, _, words, _ = _keys(raws)
            found += [_asked(distinct(grams)), distinct(words)]
        return distinct(np.concatenate(found))

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        keys = wanted(block)
        parts = (keys >> part_shift).astype(np.int64)
        ends = np.flatnonzero(np.diff(parts, append=-1)) + 1
        packed = [k.tobytes() for k in np.split(keys, ends[:-1])]
        return pd.DataFrame({"part": parts[ends - 1], "block": block["block"].iloc[0], "packed": packed})

    def answer(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("key", key=lambda k: k.to_numpy().view(np.uint64))
        keys, values = part["key"].to_numpy().view(np.uint64), part["value"].to_numpy()
        replies = []
        for packed in asked["packed"]:
            replies.append(values[np.searchsorted(keys, np.frombuffer(packed, np.uint64))].tobytes())
        return pd.DataFrame(
            {"block": asked["block"], "part": asked["part"], "packed_keys": asked["packed"], "packed": replies}
        )

    def score(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        # Keys are in order within a part, and parts follow each other.
        replies = replies.sort_values("part")
        places = Places(np.frombuffer(b"".join(replies["packed_keys"]), np.uint64))
        values = np.frombuffer(b"".join(replies["packed"]))
        scores, base, known, tokens = [], [], [], []
        end_count = values[places.of(np.array([END_WORD]))[0]]
        for _, raws in slices(list(block["text"])):
            grams, starts, words, counts = _keys(raws)
            scores.append(np.add.reduceat(values[places.of(_asked(grams))], starts))
            text = np.concatenate([np.repeat(np.arange(len(raws)), counts), np.arange(len(raws))])
            seen = np.concatenate([values[places.of(words)], np.full(len(raws), end_count)])
            base.append(np.bincount(text, np.log10((seen + 1) / (train_tokens + kinds + 1)), len(raws)))
            known.append(np.bincount(text, seen > 0, len(raws)))
            tokens.append(counts + 1)
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "learn": block["learn"],
                "n_tokens": np.concatenate(tokens),
                "n_known": np.concatenate(known).astype(np.int64),
                "train_tokens": train_tokens,
                "base_score": np.concatenate(base),
                "score": np.concatenate(scores),
            }
        )

    asked = texts.groupBy("block").applyInPandas(ask, "part long, block long, packed binary")
    replies = asked.groupBy("part").cogroup(model.groupBy("part")).applyInPandas(
        answer, "block long, part long, packed_keys binary, packed binary"
    )
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(
        score,
        "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document; a seventh of them is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs.withColumn("learn", ~held_out(F.col("doc_id"), 7)))
    return scored.select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
