"""Finding benchmark items in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units of measurement become
placeholders.  Windows of five template words are joined on their hash.  A window
says where it lies in the item and in the document, so the values that fill the
placeholders can be compared: a question whose values were exchanged throughout is
still that question, but the same value can't stand for two.  Items without a window
of enough literal words are looked for word by word, with their values.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictree.llm.batches import mix
from topictree.llm.columns import let

WINDOW = 5
# A window needs this many words that are no placeholders.
LITERALS = 3
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr ms hz khz mhz ghz w kw mw v a j kj cal kcal "
    "percent degrees meters metres kilometers kilometres miles feet inches grams kilograms pounds liters litres "
    "seconds minutes hours days weeks months years dollars euros cents".split()
)
_TOKEN = regex.compile(r"\p{L}[\p{L}\p{M}]*|\p{N}+(?:[.,:]\p{N}+)*|[.!?:\n]+")
_WORD, _CAPITAL, _NUMBER, _UNIT, _STOP = range(5)
# The join is spared windows that fall on an empty bit of this fixed-size map.
MAP_BITS = 1 << 25
MAX_BROADCAST_WINDOWS = 500_000
_WINDOW_ROWS = "key long, at int, window long, slots array<long>, whole int"
# Odd, so that it has an inverse among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15


class _Tokens(dict):
    """A hash of each token seen so far, with its kind in the last three bits."""

    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        low = token.lower()
        if token[0] in ".!?:\n":
            kind = _STOP
        elif token[0].isnumeric():
            kind = _NUMBER
        elif low in UNITS:
            kind = _UNIT
        else:
            kind = _CAPITAL if token[0].isupper() and token[1:].islower() else _WORD
        digest = blake2b(low.encode("utf-8", "replace"), digest_size=7).digest()
        found = self[token] = int.from_bytes(digest) << 3 | kind
        return found


def _words(text: str, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The value of each word of a text, and the placeholder it becomes or 0."""
    found = np.array([tokens[t] for t in _TOKEN.findall(text)], np.int64)
    kind, value = found & 7, (found & ~7).view(np.uint64)
    before = np.concatenate([[_STOP], kind[:-1]])
    slot = np.zeros(len(kind), np.uint64)
    slot[kind == _NUMBER] = 1
    slot[(kind == _UNIT) & (before == _NUMBER)] = 2
    slot[(kind == _CAPITAL) & (before != _STOP)] = 3
    words = kind != _STOP
    return value[words], slot[words]


def _windows(value: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of each template window."""
    n = len(slot) - WINDOW + 1
    if n < 1:
        return np.zeros(0, int), np.zeros(0, np.uint64)
    template = np.where(slot > 0, slot, value)
    hashed = template[:n]
    for k in range(1, WINDOW):
        hashed = hashed * np.uint64(_BASE) + template[k : k + n]
    filled = np.concatenate([[0], np.cumsum(slot > 0)])
    at = np.flatnonzero(filled[WINDOW:] - filled[:-WINDOW] <= WINDOW - LITERALS)
    return at, mix(hashed[at])


def _sequences(value: np.ndarray, lengths: list[int]) -> Iterator[np.ndarray]:
    """The distinct hashes of all runs of words of each length, values included."""
    lengths = [length for length in lengths if length <= len(value)]
    if not lengths:
        return
    powers = np.full(len(value), _BASE, np.uint64)
    inverse = np.full(len(value), pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value) * powers)])
    for length in lengths:
        run = (sums[length:] - sums[:-length]) * inverse[: len(value) - length + 1]
        yield np.unique(mix(run + np.uint64(length)))


def item_windows(items: DataFrame) -> DataFrame:
    """All template windows of ``items`` (key, text); an item without any is one window as a whole.

    Columns: key, at (place of the first word), window (hash), slots (the value of each
    word that is a placeholder, 0 for the others) and whole (the number of words of an
    item that is one window, or 0).
    """
    return _find_windows(items, None, [])


def document_windows(docs: DataFrame, bits: np.ndarray, lengths: list[int]) -> DataFrame:
    """The windows of ``docs`` (key, text) whose bit is set, also those of ``lengths`` words."""
    return _find_windows(docs, bits, lengths).drop("whole")


def _find_windows(texts: DataFrame, bits: np.ndarray | None, lengths: list[int]) -> DataFrame:
    def known(window: np.ndarray) -> np.ndarray:
        bit = window % np.uint64(MAP_BITS)
        return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _Tokens()
        for batch in batches:
            keys, places, hashes, slots, wholes = [], [], [], [], []

            def add(key: int, at: np.ndarray, window: np.ndarray, values: np.ndarray, whole: int) -> None:
                keys.append(np.full(len(at), key))
                places.append(at)
                hashes.append(window.view(np.int64))
                slots.extend(values.view(np.int64))
                wholes.append(np.full(len(at), whole))

            for key, text in zip(batch["key"], batch["text"]):
                value, slot = _words(text, tokens)
                at, window = _windows(value, slot)
                whole = _sequences(value, lengths)
                if bits is not None:
                    hit = known(window)
                    at, window = at[hit], window[hit]
                    whole = (w[known(w)] for w in whole)
                elif not len(at):
                    whole = _sequences(value, [len(value)] if len(value) else [])
                if len(at):
                    values = np.where(slot > 0, value, np.uint64(0))
                    add(key, at, window, values[at[:, None] + np.arange(WINDOW)], 0)
                for window in whole:
                    if len(window):
                        none = np.zeros((len(window), WINDOW), np.uint64)
                        add(key, np.zeros(len(window), int), window, none, len(value))
            if keys:
                yield pd.DataFrame(
                    {
                        "key": np.concatenate(keys),
                        "at": np.concatenate(places),
                        "window": np.concatenate(hashes),
                        "slots": slots,
                        "whole": np.concatenate(wholes),
                    }
                )

    return texts.where("text IS NOT NULL").select("key", "text").mapInPandas(find, _WINDOW_ROWS)


def _one_alignment(runs: Column) -> Column:
    """The runs of a passage, largest first, as one; a place counts where the largest run has it.

    Phrases that return within an item also match each other, which says nothing.
    """

    def added(all_runs: Column, run: Column) -> Column:
        new = F.filter(run["filled"], lambda w: ~F.array_contains(all_runs["places"], w["at"]))
        places = F.array_union(all_runs["places"], run["places"])
        return F.struct(places.alias("places"), F.concat(all_runs["filled"], new).alias("filled"))

    nothing = F.struct(*[F.slice(runs[0][c], 1, 0).alias(c) for c in ("places", "filled")])
    return F.aggregate(runs, nothing, added)


def _agreeing(places: Column, filled: Column) -> Column:
    """The ``places`` of windows in which each value of the item stands for one value of the document.

    ``filled`` has the windows with placeholders: at, and values (item, doc).  If a value
    of the item meets several, its own counts, or else the one in most windows.
    """

    def checked(swaps: Column) -> Column:
        items = F.array_distinct(F.transform(swaps, lambda s: s["item"]))
        return F.when(F.size(items) == F.size(swaps), places).otherwise(let(ranked(swaps), kept))

    def ranked(swaps: Column) -> Column:
        several = F.filter(swaps, lambda s: F.size(F.filter(swaps, lambda o: o["item"] == s["item"])) > 1)
        return F.transform(
            several,
            lambda s: F.struct(
                s.alias("swap"),
                F.struct(
                    (s["item"] == s["doc"]).alias("own"),
                    F.size(F.filter(filled, lambda w: F.array_contains(w["values"], s))).alias("windows"),
                    s["doc"].alias("doc"),
                ).alias("rank"),
            ),
        )

    def kept(several: Column) -> Column:
        def better(r: Column) -> Column:
            return F.filter(several, lambda o: (o["swap"]["item"] == r["swap"]["item"]) & (o["rank"] > r["rank"]))

        wrong = F.filter(several, lambda r: F.size(better(r)) > 0)
        wrong = F.transform(
            wrong,
            lambda r: F.struct(r["swap"].alias("swap"), F.exists(better(r), lambda o: o["rank"]["own"]).alias("edited")),
        )
        return let(wrong, without_wrong)

    def without_wrong(wrong: Column) -> Column:
        # One edited place costs its own windows.  A value that was exchanged for several
        # makes another question, so the words around it don't count either.
        reach = F.transform(
            filled,
            lambda w: F.struct(
                w["at"].alias("at"),
                F.array_max(
                    F.transform(
                        F.filter(wrong, lambda x: F.array_contains(w["values"], x["swap"])),
                        lambda x: F.when(x["edited"], 1).otherwise(WINDOW),
                    )
                ).alias("reach"),
            ),
        )
        reach = F.filter(reach, lambda r: r["reach"].isNotNull())
        return let(reach, lambda rs: F.filter(places, lambda p: ~F.exists(rs, lambda r: F.abs(p - r["at"]) < r["reach"])))

    return let(F.array_distinct(F.flatten(F.transform(filled, lambda w: w["values"]))), checked)


def _contested(filled: Column) -> Column:
    """Whether a value of the item was exchanged for several values, none of which clearly prevails."""
    swaps = F.flatten(F.transform(filled, lambda w: F.array_distinct(w["values"])))

    def lost(all_swaps: Column, item: Column) -> Column:
        docs = F.transform(F.filter(all_swaps, lambda s: s["item"] == item), lambda s: s["doc"])
        most = F.array_max(F.transform(F.array_distinct(docs), lambda d: F.size(F.filter(docs, lambda x: x == d))))
        return ~F.array_contains(docs, item) & (4 * most < 3 * F.size(docs))

    return let(swaps, lambda found: F.exists(F.array_distinct(F.transform(found, lambda s: s["item"])), lambda i: lost(found, i)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = 0.8) -> DataFrame:
    """The benchmark items that documents hold: (doc_id, text_hash, item_id, coverage).

    A document holds an item if windows they share cover at least ``covered`` of the
    item's words that lie in any window.  Within one passage of the document, each value
    of the item stands for one value of the document, also where words were put in between;
    windows with another value in its place don't count.  An item without a window of enough
    literal words, such as one of fewer than five words, is held by documents that have
    all its words and values in a row.  Texts without a word, null texts and empty tables
    give no leaks.  Rows equal in doc_id and text count once, and so do items.
    """
    items = benchmark.where("text IS NOT NULL").select(
        "item_id", F.xxhash64("item_id", "text").alias("key"), "text"
    )
    known = item_windows(items).select(
        F.col("key").alias("item_key"), F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"), "whole"
    )
    known = known.dropDuplicates(["item_key", "item_at"]).persist()
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    # At most MAP_BITS numbers, whatever the size of the benchmark.
    places = known.select(F.pmod("window", F.lit(MAP_BITS)).cast("int").alias("bit")).distinct().toPandas()["bit"]
    places = places.to_numpy(np.int64)
    np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
    word = F.explode(F.sequence("item_at", F.col("item_at") + WINDOW - 1))
    length = known.select("item_key", word.alias("word")).groupBy("item_key").agg(F.count_distinct("word").alias("words"))
    small = known.limit(MAX_BROADCAST_WINDOWS + 1).count() <= MAX_BROADCAST_WINDOWS

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    lengths = [r.whole for r in known.where("whole > 0").select("whole").distinct().collect()]
    found = document_windows(texts, bits, lengths)
    shared = found.join(F.broadcast(known) if small else known, "window")
    values = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    values = F.filter(values, lambda v: v["item"] != 0)
    # Everything that is collected lies within one item.
    runs = shared.groupBy("key", "item_key", (F.col("at") - F.col("item_at")).alias("distance")).agg(
        F.collect_set("item_at").alias("places"),
        F.collect_set(F.when(F.size(values) > 0, F.struct(F.col("item_at").alias("at"), values.alias("values")))).alias(
            "filled"
        ),
    )
    # Words put in or left out shift what follows; another copy lies about an item's length away.
    along = Window.partitionBy("key", "item_key").orderBy("distance")
    apart = F.col("distance") - F.lag("distance").over(along) > F.col("words") / 2
    runs = runs.join(length, "item_key").withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    runs = runs.withColumn("kept", _agreeing(F.col("places"), F.col("filled")))
    runs = runs.withColumn("passage", F.sum("apart").over(along)).groupBy("key", "item_key", "passage")
    run = F.struct((-F.size("places")).alias("rank"), "distance", "places", "filled")
    runs = runs.agg(
        _one_alignment(F.array_sort(F.collect_list(run)))["filled"].alias("aligned"),
        F.flatten(F.collect_list("kept")).alias("places"),
    )
    runs = runs.where(~_contested(F.col("aligned"))).select("key", "item_key", "places")
    covers = F.array_distinct(
        F.flatten(
            F.transform(
                F.flatten(F.collect_set("places")), lambda p: F.sequence(p, p + F.lit(WINDOW - 1))
            )
        )
    )
    hits = runs.groupBy("key", "item_key").agg(F.size(covers).alias("hit"))
    hits = hits.join(length, "item_key").withColumn("coverage", F.col("hit") / F.col("words"))
    names = items.select(F.col("key").alias("item_key"), "item_id").distinct()
    leaks = hits.where(F.col("coverage") >= covered).join(names, "item_key")
    found_in = texts.select("doc_id", "key").join(leaks, "key")
    return found_in.select("doc_id", F.col("key").alias("text_hash"), "item_id", "coverage").distinct()


def remove_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; see :func:`find_leaks`.

    Items of fewer than ``least_words`` words are passed over: an answer such as "Yes"
    stands in many texts that never saw the benchmark.
    """
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    leaks = find_leaks(docs, benchmark.where(words >= least_words)).select("text_hash").distinct()
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("text_hash"))
    return marked.join(leaks, "text_hash", "left_anti").select("doc.*")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_hash")
