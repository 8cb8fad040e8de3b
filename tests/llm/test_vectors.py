"""Near-duplicate vectors, against a comparison of all pairs."""

import numpy as np
import pytest

from crewlens.llm import vectors
from crewlens.sources.tables import read_table


def plain(rows, least=0.95):
    good = [(i, np.asarray(v, float)) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    ids = np.array([i for i, _ in good])
    unit = vectors.unit_rows([v for _, v in good])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(near, component[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    links = {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), component, strict=True)}
    return {i: links.get(i, (0, i)) for i, _ in rows}


def test_embeddings_table(spark, sf_dir, data_root):
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.run_near_vectors(spark, sf_dir).collect()}
    want = plain([(r["vec_id"], r["embedding"]) for r in read_table(spark, sf_dir, "embeddings").collect()])
    assert got.keys() == want.keys()
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


def test_shards_together_find_all_links(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 16))
    copies = base[rng.integers(500, size=900)] + rng.normal(size=(900, 16)) * rng.choice([0, 0.1, 0.25], (900, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, copies]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(df, shard_rows=200).collect()}
    want = plain(rows)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1e300, 1e299]), (4, [0.0, 0.0]), (5, None), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, []), (10, [1.0, 0.0]), (11, [0.0, -1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, n_links int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(df).collect()}
    assert {i: g for i, g in got.items() if g[0]} == {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 10: (3, 1, False)}
    assert all(got[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 11))
    assert vectors.near_vectors(df.where("false")).count() == 0


def test_links_reach_all_shards_of_a_large_group(spark):
    # 900 vectors, nearly all within range of each other, over about 15 shards.
    rng = np.random.default_rng(5)
    group = np.eye(24)[0] + rng.normal(size=(900, 24)) * 0.04
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([group, rng.normal(size=(100, 24))]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(df, shard_rows=60).collect()}
    assert got == plain(rows)


def test_links_come_from_the_graph_and_are_audited(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base + rng.normal(size=(60, 16)) * 0.05]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    distinct = df.selectExpr("vec_id", "embedding AS vector", "1L AS copies")
    assert vectors.count_links(distinct, distinct.collect(), 0.95) == 120
    assert vectors.near_vectors(df).where("n_links = 1").count() == 120

    def build_nothing(rows):
        return rows[["vec_id"]].assign(near=[[] for _ in range(len(rows))])

    monkeypatch.setattr(vectors, "_build_shard", build_nothing)
    with pytest.warns(UserWarning, match=r" \d of 120 audited links"):
        assert vectors.near_vectors(df).where("n_links > 0").count() < 10  # medoids need no edge
