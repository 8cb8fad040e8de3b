"""Source mixing: targets against a plain loop, exact totals per source, and repeatable rounding."""

import re

import numpy as np
from pyspark.sql import functions as F

from crewlens.llm import mixing
from crewlens.sources.tables import read_table


def plain_targets(sizes, cap=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > cap * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def check(df, docs):
    rows, size_of = df.collect(), {}
    sizes, taken, largest = {}, {}, {}
    source = {r["doc_id"]: r["source"] for r in docs}
    for r in docs:
        size_of[r["doc_id"]] = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    assert len(rows) == len(docs)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["size"] == size_of[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        largest[s] = max(largest.get(s, 0), r["size"])
    target = plain_targets(sizes)
    for r in rows:
        assert np.isclose(r["target"], target[source[r["doc_id"]]]) and r["source_size"] == sizes[source[r["doc_id"]]]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] + 1e-6


def test_documents_reach_their_targets(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source").collect()
    check(mixing.run_mix_sources(spark, sf_dir), docs)
    again = [sorted(mixing.mix_sources(read_table(spark, sf_dir, "documents").repartition(n)).collect()) for n in (1, 7)]
    assert again[0] == again[1]


def test_capped_sources_and_odd_rows(spark):
    # Made-up rows: tiny sources hit their limit, one source holds most rows, one has no words.
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(1, 90)), "big", 1) for i in range(700)]
    rows += [(1000 + i, "one two", s, 1) for i, s in enumerate(["a", "a", "b", None, None, "é"])]
    rows += [(2000, None, "a", 1), (2001, "", "empty", 1), (2002, "x " * 30_000, "c", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    check(mixing.mix_sources(df), df.collect())
    mixed, copies = mixing.repeat_to_targets(df), {r["doc_id"]: r["copies"] for r in mixing.mix_sources(df).collect()}
    assert mixed.columns == df.columns
    counted = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counted == {i: n for i, n in copies.items() if n}
    assert mixing.mix_sources(df.where("false")).count() == 0
    repeated = spark.createDataFrame([(1, "a b", "s")] * 300 + [(None, "a", "s")] * 3, "doc_id long, text string, source string")
    assert mixing.mix_sources(repeated).agg(F.sum("taken")).first()[0] in range(600, 607)


def test_expectations_are_kept(spark):
    items = spark.createDataFrame([("s", i, 1 + i % 5, 0.3) for i in range(200)], "source string, doc_id long, size long, p double")
    picked = sum(mixing.round_fractions(items, seed).where("more").count() for seed in range(0, 12, 2))
    assert 0.22 < picked / (6 * 200) < 0.38
