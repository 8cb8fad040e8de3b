"""Approximate profiles against exact answers, within their stated tolerances."""

import os

import pytest
from pyspark.sql import functions as F

from crewlens.plans import people


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_within_tolerance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    hc = spark.read.parquet(f"{base}/headcount.parquet")
    got = {r["column_name"]: r for r in people.run_approx_profile_headcount(spark, base).collect()}
    exact = hc.agg(*[F.count_distinct(c).alias(c) for c in hc.columns], *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in hc.columns], F.count("*").alias("_rows")).first()
    assert set(got) == set(hc.columns)
    for c in hc.columns:
        r = got[c]
        assert r["n_rows"] == exact["_rows"] and r["n_null"] == exact[f"_n_{c}"]
        if exact[c] <= 100:
            assert r["approx_distinct"] == exact[c], c
        else:
            assert abs(r["approx_distinct"] - exact[c]) <= 0.05 * exact[c], c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pay_quantiles_are_values_of_the_right_rank(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    prior = spark.read.parquet(f"{base}/pay_review_prior.parquet")
    got = people.run_pay_quantiles_approx(spark, base).collect()
    rows = prior.where(F.col("management_board").isNotNull() & F.col("current_annualized_rate").isNotNull()).select(
        "management_board", "current_annualized_rate").collect()
    by_board = {}
    for r in rows:
        by_board.setdefault(r["management_board"], []).append(r["current_annualized_rate"])
    for r in got:
        values = sorted(by_board.get(r["management_board"], []))
        n = len(values)
        assert r["n"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[name]
            if n == 0:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (name, v)
            # q * n usually falls between two ranks; for small boards 1% of n is less
            # than one rank, so the nearest rank on either side is accepted as well
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (name, v, q * n)
