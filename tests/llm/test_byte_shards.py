"""Shards of documents; all texts are made up for the tests."""

from collections import defaultdict

from pyspark.sql import functions as F

from shoplens.llm.byte_shards import KEY_BITS, find_edges, shard_by_bytes


def test_edge_behind_the_last_possible_key_fits_a_long(spark):
    sizes = spark.createDataFrame([(2**KEY_BITS - 1, 100)], "key long, size long")
    edges = find_edges(sizes, 4)
    assert len(edges) == 3 and sizes.filter(F.col("key") >= edges[-1]).count() in (0, 1)


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(i, f"text number {i % 700} " + "é" * (i % 700 % 50)) for i in range(2100)] + [(None, None), (1, "")]
    out = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    shards, slots, load = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in out:
        assert r["size"] == len((r["text"] or "").encode()) + 16
        shards[r["text"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert len(out) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards.values()) <= 4  # at most one group lies across each edge
    assert max(load.values()) < 1.05 * min(load.values())
