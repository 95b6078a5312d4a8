"""Sharding by balanced label propagation.

Documents that share a link value (by default: equal texts) should lie in the same
shard, and all shards should hold the same number of documents.  Every document
starts in a shard given by its hash.  Then, round by round, linked documents move
to the shard where most of their neighbours are, as long as it has room or as many
documents want to go the other way.  At last,
documents of shards that are too full fill the gaps of the others, those without
links first.

Documents with the same links move together, in cells.  A cell holds only a
fraction of a group, so a group larger than a shard spreads over as few shards as
it needs, and no group is ever handled by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictree.llm.columns import text_size
from topictree.session import cut_lineage

MOVE_STEPS = 256
# While documents move, a shard may hold this much more than its share.
SLACK = 1.1


def _cells(rows: DataFrame, shards: int) -> DataFrame:
    """One row per cell with a neighbour: (cell, links, part, n, shard)."""
    cells = rows.groupBy("cell", "links", "part").agg(F.count("*").alias("n"))
    linked = cells.select(F.explode("links").alias("link"), "n").groupBy("link").agg(F.sum("n").alias("linked"))
    linked = linked.where("linked > 1")
    with_neighbour = (
        cells.select("cell", F.explode("links").alias("link")).join(linked, "link").select("cell").distinct()
    )
    return cells.join(with_neighbour, "cell").withColumn("shard", F.col("part") % shards)


def _quotas(wishes: dict[tuple[int, int], int], room: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many documents may move between two shards: as many as come back, and what there is room for."""
    left, quotas = dict(room), {}
    for (shard, to), n in sorted(wishes.items()):
        swapped = min(n, wishes.get((to, shard), 0))
        added = min(n - swapped, max(0, left[to]))
        left[to] -= added
        quotas[shard, to] = swapped + added
    return quotas


def _moves(cells: DataFrame, room: dict[int, int], turn: int) -> DataFrame:
    """The cells with the shard they are in after this round, and whether they moved."""
    links = cells.select("cell", "n", "shard", F.explode("links").alias("link"))
    votes = links.groupBy("link", F.col("shard").alias("to")).agg(F.sum("n").alias("votes"))
    # Every other round, cells may also wish for a full shard and change places with others.
    has_room = F.lit(turn % 2 == 1)
    for shard, free in room.items():
        has_room = has_room | ((F.col("to") == shard) & (F.col("n") <= free))
    wish = (
        links.join(votes, "link")
        .where((F.col("to") == F.col("shard")) | has_room)
        .groupBy("cell", "to")
        # On a tie, all members of a group must prefer the same shard.
        .agg(F.sum("votes").alias("votes"), F.min(F.xxhash64("link", "to")).alias("tie"))
        .groupBy("cell")
        .agg(F.max(F.struct("votes", "tie", "to"))["to"].alias("to"))
    )
    step = F.pmod(F.xxhash64("cell", F.lit(turn)), F.lit(MOVE_STEPS)).alias("step")
    cells = cut_lineage(cells.drop("moved").join(wish, "cell").select("*", step))
    queue = cells.where("to != shard").groupBy("shard", "to", "step").agg(F.sum("n").alias("n"))
    wishes = {(r["shard"], r["to"]): r["n"] for r in queue.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
    quota = F.lit(0)
    for (shard, to), n in _quotas(wishes, room).items():
        quota = F.when((F.col("shard") == shard) & (F.col("to") == to), n).otherwise(quota)
    # Steps are let in one after another until the quota is used up.
    total = F.sum("n").over(Window.partitionBy("shard", "to").orderBy("step"))
    open_steps = queue.select("shard", "to", "step", (total <= quota).alias("moved")).where("moved")
    # At most shards * shards * MOVE_STEPS rows.
    cells = cells.join(F.broadcast(open_steps), ["shard", "to", "step"], "left")
    shard = F.when(F.col("moved"), F.col("to")).otherwise(F.col("shard"))
    return cells.select("cell", "links", "part", "n", shard.alias("shard"), F.coalesce("moved", F.lit(False)).alias("moved"))


def propagate(cells: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Move cells towards their neighbours until nothing moves, for at most ``rounds`` rounds."""
    cells, idle = cut_lineage(cells), 0
    for turn in range(rounds):
        load = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = {s: capacity - load.get(s, 0) for s in range(shards)}
        cells = cut_lineage(_moves(cells, room, turn))
        idle = idle + 1 if cells.where("moved").isEmpty() else 0
        if idle == 2:
            break
    return cells


def _pick(values: Sequence[int], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), at + 1)


def _fill(ranked: DataFrame, load: list[int]) -> DataFrame:
    """Turn (label, rank) into (shard, slot) so that shard sizes differ by at most one."""
    n, k = sum(load), len(load)
    size = [n // k + (s < n % k) for s in range(k)]
    over = [max(0, held - full) for held, full in zip(load, size)]
    gaps = [max(0, full - held) for held, full in zip(load, size)]
    # Documents beyond a shard's size are counted through, and so are the gaps.
    nth = F.col("rank") - _pick(size, F.col("label")) + _pick([sum(over[:s]) for s in range(k)], F.col("label"))
    moved_to = F.lit(0)
    for s in range(1, k):
        moved_to = F.when(F.col("nth") >= sum(gaps[:s]), s).otherwise(moved_to) if gaps[s] else moved_to
    ranked = ranked.withColumn("nth", nth).withColumn("stays", F.col("rank") < _pick(size, F.col("label")))
    ranked = ranked.withColumn("shard", F.when(F.col("stays"), F.col("label")).otherwise(moved_to))
    in_gap = F.col("nth") - _pick([sum(gaps[:s]) for s in range(k)], F.col("shard")) + _pick(load, F.col("shard"))
    return ranked.withColumn("slot", F.when(F.col("stays"), F.col("rank")).otherwise(in_gap))


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    links: Sequence[Column] | None = None,
    keep: Sequence[str] = ("doc_id",),
    rounds: int = 12,
) -> DataFrame:
    """Put every document into a shard: the ``keep`` columns, size, text_crc32, shard and slot.

    Documents that agree in one of ``links`` (default: the text) are neighbours; null
    links nothing.  Shards hold equally many documents, give or take one, and the slots
    of a shard count from 0 without gaps.  ``size`` is the text's UTF-8 bytes plus 1; a
    null text counts as empty.  Repeated rows are documents of their own.  An empty
    table gives an empty result.
    """
    keys = [F.col("text")] if links is None else list(links)
    values = F.array(*[F.when(v.isNotNull(), F.xxhash64(F.lit(i), v)) for i, v in enumerate(keys)])
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        *[F.col(f"`{c}`").alias(f"keep_{i}") for i, c in enumerate(keep)],
        text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.array_compact(values).alias("links"),
        F.xxhash64("doc_id", F.lit("order")).alias("place"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards * shards)).cast("int").alias("part"),
    )
    rows = cut_lineage(rows.withColumn("cell", F.xxhash64("links", "part")))
    cells = propagate(_cells(rows, shards), shards, int(SLACK * rows.count() / shards), rounds)
    labels = cells.select("cell", F.col("shard").alias("linked_shard"))
    rows = rows.join(labels, "cell", "left").select(
        "*",
        F.coalesce("linked_shard", F.col("part") % shards).alias("label"),
        F.col("linked_shard").isNull().alias("alone"),
    )
    # One sort ranks the documents of every shard: count the rows of each task, then add up.
    order = ["label", "alone", "links", "place"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    rows = cut_lineage(
        rows.select("*", F.shiftright(row, 33).alias("task"), row.bitwiseAND((1 << 33) - 1).alias("row"))
    )
    tasks = rows.groupBy("label", "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy("label").orderBy("task")) - F.col("n")
    tasks = cut_lineage(tasks.select("label", "task", "n", (before - F.col("first")).alias("shift")))
    load = {r["label"]: r["n"] for r in tasks.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    # A row per task and shard it holds; small beside the rows.
    ranked = rows.join(tasks.drop("n"), ["label", "task"]).withColumn("rank", F.col("row") + F.col("shift"))
    placed = _fill(ranked, [load.get(s, 0) for s in range(shards)])
    return placed.select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
    )


def shard_manifest(docs: DataFrame) -> DataFrame:
    """Where every document goes, with the law the shards follow: equally many rows."""
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of the documents of a folder."""
    return shard_manifest(spark.read.parquet(f"{folder}/documents.parquet"))
