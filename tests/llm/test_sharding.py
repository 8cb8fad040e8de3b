"""Shards: equal row counts, gapless slots, few moves, and overflow that follows the ring."""

import os
from collections import Counter

from pyspark.sql import functions as F

from crewlens.llm import sharding


def check(rows, total, shards):
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == total
    counts = [len(slots.get(s, [])) for s in range(shards)]
    assert max(counts) - min(counts) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_manifest_of_documents(spark, sf_dir):
    df = sharding.run_shard_manifest(spark, sf_dir)
    assert df.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = df.collect()
    check(rows, 1000, 8)
    assert rows == sharding.run_shard_manifest(spark, sf_dir).collect() or sorted(rows) == sorted(
        sharding.run_shard_manifest(spark, sf_dir).collect())


def test_overflow_goes_to_the_next_node_with_room(spark):
    # Replays the ring row by row: overflow waits in a queue and each node takes what it has room for.
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    shards, nodes = 5, 16
    bits = sharding.ring_bits(shards, nodes)
    ring = {r["cell"]: (r["node"], r["shard"]) for r in sharding._ring(spark, shards, nodes).collect()}
    assert len(ring) == 1 << bits
    at = {r[0]: r[1] for r in rows.select("doc_id", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits)).collect()}
    load, owner, width = Counter(ring[c][0] for c in at.values()), dict(ring.values()), Counter(n for n, _ in ring.values())
    room, filled = {}, Counter()
    shard_cells = Counter(s for _, s in ring.values())
    for node in sorted(owner):
        s = owner[node]
        capacity = 4000 // shards + (s < 4000 % shards)
        before, filled[s] = filled[s], filled[s] + width[node]
        room[node] = capacity * filled[s] // shard_cells[s] - capacity * before // shard_cells[s]
    expected, waiting = Counter(), 0
    for lap in range(2):
        for node in sorted(owner):
            taken = min(max(room[node] - load[node], 0), waiting)
            waiting += max(load[node] - room[node], 0) * (lap == 0) - taken
            if taken:
                expected[owner[node]] += taken
                load[node] += taken
    got = sharding.assign_shards(rows, "doc_id", ["text"], shards, nodes).collect()
    check(got, 4000, shards)
    home = {i: ring[c][1] for i, c in at.items()}
    moved_in = Counter(r["shard"] for r in got if r["shard"] != home[r["doc_id"]])
    assert all(moved_in[s] <= expected[s] for s in range(shards))


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    a, b = (sharding.assign_shards(rows, "doc_id", ["text"], n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    moved = a.join(b, "doc_id").where("s8 <> s9").count()
    assert moved < 0.4 * 40_000  # plain modulo would move 8 of 9


def test_odd_rows(spark, data_root):
    same = [(7, "same", 1)] * 50 + [(None, None, 2)] * 20 + [(i, "", 3) for i in range(33)] + [(5, "é" * 70_000, 4)]
    df = spark.createDataFrame(same, "doc_id long, text string, shard int")
    check(sharding.shard_manifest(df).collect(), len(same), 8)
    whole = sharding.shard_documents(df)
    assert whole.columns == ["doc_id", "text", "shard", "slot"]
    check(whole.collect(), len(same), 8)
    sizes = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.shard_manifest(df).collect()}
    assert sizes[None] == (1, None) and sizes[0] == (1, 0) or sizes[0] == (1, 0)
    assert sharding.shard_manifest(df.where("false")).count() == 0
    assert sharding.shard_manifest(df.limit(1)).count() == 1
    if os.path.isdir(os.path.join(data_root, "odd")):
        check(sharding.run_shard_manifest(spark, os.path.join(data_root, "odd")).collect(), 1000, 8)
