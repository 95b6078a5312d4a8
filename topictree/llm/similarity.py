"""Near-duplicate classes by an exact Jaccard join on word n-grams.

Two texts are linked if their sets of distinct 5-word shingles have a Jaccard
similarity of at least 0.8; a class holds everything that links connect.  The join
loses no link:

* Linked sets must share one of their rarest shingles.  Each set is sorted by how
  many sets hold a shingle, and only the first fifth (its prefix) is joined.  A set
  whose prefix no other set shares is done at once, which is true of most texts.
* The sizes of two sets and the places of a shared shingle bound what they can have
  in common, and so do the sizes of the parts they split into (the suffix filter).
  Only pairs that pass are compared in full, each of them once.
* In a group of thousands of near copies all pairs would be far too many.  So every
  shingle first links its sets to one leader only, then those outside the leader's
  class to a few more.  The rest of its pairs are formed only between sets that are
  not in one class yet and whose outlines, small maps of their shingles, differ in few
  enough places.

How often a shingle occurs is not looked up row by row.  Documents are dealt into
blocks of a few megabytes; each block asks for its shingles in packed form and gets
packed counts back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.batches import mix, slices, word_hashes
from topictree.session import cut_lineage

WORDS = 5
PERCENT = 80
BLOCK_BYTES = 8_000_000
# Leaders of a shingle in each round before all its open pairs are formed.
LEADERS = (1, 16)
# Labels of classes are copied so often, so that no copy serves a whole large class.
LABEL_COPIES = 16
# So many links are connected at once in one task, 16 bytes each; more of them need rounds of joins.
MAX_TASK_LINKS = 2_000_000
# Tables of links and labels, two numbers a row.
MAX_BROADCAST_ROWS = 200_000
PARTITION_ROWS = 100_000
LEAST_PARTITIONS = 8
_SET_ROWS = "doc_id long, row_key long, n_shingles long, set_id long, prefix array<long>, shingles array<long>, outline array<long>"


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than WORDS words make one shingle."""
    for _, raws in slices(texts):
        words, counts = word_hashes(raws)
        n = len(words)
        padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
        rolled = np.zeros(n, np.uint64)
        for k in range(WORDS):
            rolled = mix(rolled + padded[k : k + n])
        first = 0
        for count in counts.tolist():
            if count >= WORDS:
                yield np.unique(rolled[first : first + count - WORDS + 1])
            elif count:
                whole = np.full(1, count, np.uint64)
                for word in words[first : first + count]:
                    whole = mix(whole + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
            first += count


def prefix_size(n: int) -> int:
    """How many of its rarest shingles a set must look at to meet every set it links with."""
    return n - (n * PERCENT + 99) // 100 + 1


def outline(shingles: np.ndarray) -> np.ndarray:
    """A map of one or two bits per shingle, each bit flipped by every shingle that falls on it.

    Two maps never differ in more bits than their sets do in shingles.
    """
    places = 64 << max(0, len(shingles).bit_length() - 6)
    flips = np.bincount((mix(shingles) % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def pack(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as their differences: first all low bytes, last all high ones.

    Numbers that lie close together leave high bytes of zero, which a compressed shuffle does not store.
    """
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    differences = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(differences.ravel(), dtype=np.uint32)


def _few_differ(a: Column, b: Column, a_size: Column, b_size: Column) -> Column:
    """Whether the outlines of two sets allow them to be similar enough."""

    def halved(bits: Column) -> Column:
        # Bits of the longer map that fall on one place of the shorter one.
        half = (F.size(bits) / 2).cast("int")
        return F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))

    def like(bits: Column, other: Column) -> Column:
        return F.when(F.size(bits) > F.size(other), halved(bits)).otherwise(bits)

    differ = F.zip_with(like(a, b), like(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(differ, F.lit(0), lambda total, n: total + n)
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (a_size + b_size)


def _distinct_sets(texts: list[str]) -> tuple[list[np.ndarray], list[int], dict[int, int]]:
    """All sets, an id for each, and the place where each id comes first."""
    sets = list(shingle_sets(texts))
    ids = [int((mix(s + np.uint64(1)).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64)) for s in sets]
    first: dict[int, int] = {}
    for i, (s, set_id) in enumerate(zip(sets, ids)):
        if len(s):
            first.setdefault(set_id, i)
    return sets, ids, first


def ranked_sets(docs: DataFrame) -> DataFrame:
    """Each document's set, with its shingles if another document may be linked with it.

    Columns: doc_id, row_key (a hash of doc_id and text), n_shingles, set_id (the same for equal sets, null for empty ones),
    prefix (the rarest shingles, without those that no other set has), shingles and outline.
    Equal sets of one block carry their shingles once.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    part_bits = max(1, int(np.ceil(np.log2(blocks))))
    # A part holds the shingles that begin with the same bits; the next 32 bits tell them apart.
    part_shift, short_shift = np.uint64(64 - part_bits), np.uint64(32 - part_bits)
    texts = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    )

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        sets, _, first = _distinct_sets(list(block["text"]))
        wanted = np.sort(np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in first.values()]]))
        parts = (wanted >> part_shift).astype(np.int64)
        ends = np.flatnonzero(np.diff(parts, append=-1)) + 1
        short = (wanted >> short_shift).astype(np.uint32)
        return pd.DataFrame(
            {
                "part": parts[ends - 1],
                "block": block["block"].iloc[0],
                "packed": [pack(p) for p in np.split(short, ends[:-1])] if len(ends) else [],
            }
        )

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(p) for p in part["packed"]]
        known, counts = np.unique(np.concatenate(asked), return_counts=True)
        counts = np.minimum(counts, 65535).astype(np.uint16)
        replies = [counts[np.searchsorted(known, np.unique(a))].tobytes() for a in asked]
        return pd.DataFrame({"block": part["block"], "part": part["part"], "packed": replies})

    def rank(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        sets, ids, first = _distinct_sets(list(block["text"]))
        short = np.unique(np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in first.values()]]) >> short_shift)
        replies = replies.sort_values("part")["packed"]
        counts = np.frombuffer(b"".join(replies), np.uint16)
        prefixes: list[np.ndarray | None] = [None] * len(sets)
        shingles: list[np.ndarray | None] = [None] * len(sets)
        outlines: list[np.ndarray | None] = [None] * len(sets)
        for i in first.values():
            found = counts[np.searchsorted(short, sets[i] >> short_shift)]
            order = np.lexsort((sets[i], found))[: prefix_size(len(sets[i]))]
            if found[order[-1]] > 1:
                # Unshared shingles keep their places as zeros, since places count.
                prefixes[i] = np.where(found[order] > 1, sets[i][order], np.uint64(0)).view(np.int64)
                shingles[i] = sets[i].view(np.int64)
                outlines[i] = outline(sets[i])
        sizes = [len(s) for s in sets]
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "row_key": block["row_key"],
                "n_shingles": sizes,
                "set_id": pd.array([i if n else None for i, n in zip(ids, sizes)], "Int64"),
                "prefix": prefixes,
                "shingles": shingles,
                "outline": outlines,
            }
        )

    asked = texts.groupBy("block").applyInPandas(ask, "part long, block long, packed binary")
    replies = asked.groupBy("part").applyInPandas(answer, "block long, part long, packed binary")
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(rank, _SET_ROWS)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.join(ids, "set_id", "left_semi")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"{name}_set"))

    def alike(shared: Column) -> Column:
        return 100 * shared >= PERCENT * (F.size("a_set") + F.size("b_set") - shared)

    # Suffix filter: at most the smaller part can be shared on each side of the middle.
    below = [F.size(F.filter(s, lambda h: h < 0)) for s in ("a_set", "b_set")]
    above = [F.size("a_set") - below[0], F.size("b_set") - below[1]]
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(alike(F.least(*below) + F.least(*above)))
        .where(alike(F.size(F.array_intersect("a_set", "b_set"))))
        .select("a", "b")
    )


def _packed(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpointed ``rows`` of a few numbers each in no more partitions than they fill, and whether they can be broadcast."""
    n = rows.count()
    return rows.coalesce(LEAST_PARTITIONS + n // PARTITION_ROWS), n <= MAX_BROADCAST_ROWS


def _smallest_reachable(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Every id in the links between ``a`` and ``b`` with the smallest id it reaches."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    root = np.arange(len(ids))
    while len(a):
        # The root of each tree moves below the smallest root next to it.
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return pd.DataFrame({"id": ids, "root": ids[root]})


def connect(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): (id, root), the root being the smallest id.

    Up to MAX_TASK_LINKS links are connected in one task, with a single job.  More of them
    are connected by joins, whose memory no task holds as a whole.
    """
    links = cut_lineage(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"))
    if links.count() > MAX_TASK_LINKS:
        return _connect_by_joins(links)

    def roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
        if sides:
            yield _smallest_reachable(*[np.concatenate(side) for side in zip(*sides)])

    return cut_lineage(links.coalesce(1).mapInPandas(roots, "id long, root long"))


def _connect_by_joins(links: DataFrame) -> DataFrame:
    """The components of any number of links.

    Alternates between linking every node to the smallest one around it and moving on to
    that node's own smallest, so the number of rounds grows with the logarithm of a
    component's longest path.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    both, _ = _packed(cut_lineage(both))
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    labels, small = _packed(cut_lineage(labels.select("id", F.least("id", "root").alias("root"))))
    while True:
        known = F.broadcast(labels) if small else labels
        # The smallest root that any node of a component meets is passed on to all its nodes.
        heard = both.join(known.select(F.col("id").alias("b"), F.col("root").alias("near")), "b")
        heard = heard.join(known.select(F.col("id").alias("a"), F.col("root").alias("old")), "a")
        heard = heard.groupBy("old").agg(F.min("near").alias("heard"))
        after = labels.join(F.broadcast(heard) if small else heard, F.col("root") == F.col("old"))
        after = after.select("id", "root", F.least("root", "heard").alias("new"))
        hop = known.select(F.col("id").alias("hop"), F.col("root").alias("further"))
        after = after.join(hop, F.col("new") == F.col("hop")).select("id", "root", F.least("new", "further").alias("new"))
        after = cut_lineage(after)
        done = after.where("root != new").isEmpty()
        labels = after.select("id", F.col("new").alias("root"))
        if done:
            return labels


def similar_sets(sets: DataFrame) -> DataFrame:
    """Classes of linked sets, (id, root), for the sets that have a link.

    ``sets`` has one row per distinct set: set_id, prefix, shingles and outline.
    """
    tokens = sets.select("set_id", F.size("shingles").alias("n"), F.posexplode("prefix").alias("at", "token"))
    # Two sets have nothing in common before the first shingle they share, and what is
    # left of both must be enough.  That needs one set in which the shingle comes early.
    early = (100 + PERCENT) * (F.col("n") - F.col("at")) >= 2 * PERCENT * F.col("n")
    tokens = cut_lineage(tokens.where("token != 0").withColumn("early", early))
    enough = f"{100 + PERCENT} * least(n - at, other.n - other.at) >= {PERCENT} * (n + other.n)"
    spark = sets.sparkSession
    tried = links = spark.createDataFrame([], "a long, b long")
    roots = spark.createDataFrame([], "id long, root long")
    ordered = [F.least("set_id", "other.set_id").alias("a"), F.greatest("set_id", "other.set_id").alias("b")]
    for turn, leaders in enumerate(LEADERS):
        rows = tokens.join(roots, F.col("set_id") == F.col("id"), "left").withColumn("root", F.coalesce("root", "set_id"))
        rank = F.struct(F.xxhash64("set_id", F.lit(turn)).alias("rank"), "set_id", "n", "at", "root")
        team = F.pmod(F.xxhash64("set_id", F.lit(-turn)), F.lit(leaders))
        chosen = rows.where("early").groupBy("token", team.alias("team")).agg(F.min(rank).alias("leader"))
        # At most a few leaders for each shingle; a shingle whose sets are all in one class is done.
        chosen = chosen.groupBy("token").agg(F.collect_list("leader").alias("leaders"))
        classes = rows.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        chosen = chosen.join(classes.select("token"), "token")
        pairs = rows.join(chosen, "token").select("set_id", "n", "at", "root", F.explode("leaders").alias("other"))
        pairs = pairs.where("root != other.root").where(enough).select(*ordered).distinct()
        pairs = cut_lineage(pairs.join(tried, ["a", "b"], "left_anti"))
        tried = tried.union(pairs)
        links = cut_lineage(links.union(_linked(pairs, sets)))
        roots, small = _packed(connect(links))
        roots = F.broadcast(roots) if small else roots
    # What is left: pairs of a shingle's smaller classes with all its other classes.
    rows = tokens.join(roots, F.col("set_id") == F.col("id"), "left")
    rows = rows.select("token", "set_id", "n", "at", "early", F.coalesce("root", "set_id").alias("root"))
    classes = rows.groupBy("token", "root").agg(F.count("*").alias("held"), F.max("early").alias("early"))
    largest = classes.groupBy("token").agg(
        F.max(F.struct("held", "root"))["root"].alias("largest"), F.count("*").alias("k"), F.max("early").alias("any_early")
    )
    open_rows = rows.join(largest.where("k > 1 AND any_early").drop("k", "any_early"), "token")
    open_rows = cut_lineage(open_rows.join(sets.select("set_id", "outline"), "set_id"))
    # Sets in which the shingle comes late only meet those in which it comes early.
    small = open_rows.where("root != largest").withColumn("meets_all", F.col("early"))
    meets_all = F.explode(F.when(F.col("early"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))
    other = F.struct("set_id", "n", "at", "root", "outline").alias("other")
    others = open_rows.select("token", meets_all.alias("meets_all"), other)
    rest = small.join(others, ["token", "meets_all"]).where("root != other.root").where(enough)
    rest = rest.where(_few_differ(F.col("outline"), F.col("other.outline"), F.col("n"), F.col("other.n")))
    # Two small classes meet twice; one of the pairs is enough.
    rest = rest.where("other.root = largest OR set_id < other.set_id").select(*ordered).distinct()
    return connect(links.union(_linked(rest.join(tried, ["a", "b"], "left_anti"), sets)))


def _classes(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with the first of its class: (doc_id, row_key, n_shingles, first).

    ``first`` holds the doc_id and row_key of the row with the smallest doc_id; it is null
    for rows that stay alone.
    """
    rows = cut_lineage(ranked_sets(docs))
    sets = rows.where("shingles IS NOT NULL").groupBy("set_id")
    sets = cut_lineage(sets.agg(*[F.first(c).alias(c) for c in ("prefix", "shingles", "outline")]))
    roots = similar_sets(sets)
    in_order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    held = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(in_order).alias("least"), F.count("*").alias("n"))
    held = held.join(roots, F.col("set_id") == F.col("id"), "left").where("n > 1 OR root IS NOT NULL")
    held = cut_lineage(held.select("set_id", F.coalesce("root", "set_id").alias("root"), "least"))
    labels = held.groupBy("root").agg(F.min("least").alias("first"))
    copies = F.explode(F.sequence(F.lit(0), F.lit(LABEL_COPIES - 1))).alias("copy")
    labels = held.join(labels, "root").select("set_id", "first", copies)
    copy = F.pmod(F.xxhash64("doc_id"), F.lit(LABEL_COPIES)).cast("int").alias("copy")
    rows = rows.select("doc_id", "row_key", "n_shingles", "set_id", copy)
    return rows.join(labels, ["set_id", "copy"], "left").select("doc_id", "row_key", "n_shingles", "first")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: (doc_id, n_shingles, component_id).

    ``docs`` needs doc_id (long) and text.  ``component_id`` is the smallest doc_id of
    the class.  Texts without a word have no shingles and stay alone, and so do
    documents that nothing is like.  Repeated rows are copies of each other.  An empty
    table gives an empty result.
    """
    return _classes(docs).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Of rows equal in doc_id and text one stays, whatever else they hold.  Where one doc_id
    stands for several texts, each of them is judged on its own.
    """
    others = _classes(docs).where("row_key != first.row_key").select(F.col("row_key").alias("other")).distinct()
    kept = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    kept = kept.join(others, F.col("row_key") == F.col("other"), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select("doc.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of a folder."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
