"""Shards of equal size that keep linked documents together."""

from collections import Counter, defaultdict
from zlib import crc32

from topictree.llm.sharding import assign_shards, shard_manifest

SCHEMA = "doc_id long, text string, SHARD string"


def test_sizes_slots_and_digests(spark):
    texts = [None, "", "\U0001f600 x"] + [f"copy {i % 40}" for i in range(700)] + ["hot"] * 300
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], SCHEMA)
    rows = shard_manifest(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_most_copies_share_a_shard(spark):
    docs = spark.createDataFrame([(i, f"copy {i % 100}", "") for i in range(1000)], SCHEMA)
    groups = defaultdict(Counter)
    for r in assign_shards(docs, shards=4).collect():
        groups[r.doc_id % 100][r.shard] += 1
    together = sum(max(g.values()) for g in groups.values())
    assert together > 800  # by chance it would be about 400


def test_odd_tables(spark):
    same = spark.createDataFrame([(1, "x", ""), (1, "x", ""), (None, None, "")], SCHEMA)
    assert sorted((r.shard, r.slot) for r in shard_manifest(same).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shard_manifest(same.limit(0)).collect() == []
