"""The optimal-binning merge against brute force over every contiguous grouping."""

import itertools
import math
import os
import random

import pytest

from crewlens.operators import optimal_binning
from crewlens.operators.optimal_binning import best_grouping
from crewlens.plans import attrition


def _iv(groups, n, e):
    big_e, big_m = sum(e), sum(n) - sum(e)
    total = 0.0
    for i, j in groups:
        rows, ev = sum(n[i:j]), sum(e[i:j])
        p, q = ev / big_e, (rows - ev) / big_m
        total += (q - p) * math.log(q / p)
    return total


def _brute(n, e, min_share, max_bins, trend):
    k = len(n)
    best = None
    for cuts in range(0, k):
        for inner in itertools.combinations(range(1, k), cuts):
            bounds = [0, *inner, k]
            groups = list(zip(bounds[:-1], bounds[1:]))
            if len(groups) > max_bins:
                continue
            ok = True
            rates = []
            for i, j in groups:
                rows, ev = sum(n[i:j]), sum(e[i:j])
                if rows < min_share * sum(n) or ev == 0 or ev == rows:
                    ok = False
                    break
                rates.append(ev / rows)
            if not ok:
                continue
            if trend == "ascending" and any(b < a for a, b in zip(rates, rates[1:])):
                continue
            if trend == "descending" and any(b > a for a, b in zip(rates, rates[1:])):
                continue
            val = _iv(groups, n, e)
            if best is None or val > best + 1e-12:
                best = val
    return best


@pytest.mark.parametrize("seed", range(40))
@pytest.mark.parametrize("trend", [None, "ascending", "descending"])
def test_merge_matches_brute_force(seed, trend):
    rng = random.Random(seed)
    k = rng.randint(1, 8)
    n = [rng.randint(1, 40) for _ in range(k)]
    e = [rng.randint(0, x) for x in n]
    min_share, max_bins = rng.choice([0.0, 0.05, 0.2]), rng.randint(1, 5)
    want = _brute(n, e, min_share, max_bins, trend)
    got = best_grouping(n, e, min_share, max_bins, trend)
    if want is None:
        assert got is None
    else:
        assert got is not None
        assert _iv(got, n, e) == pytest.approx(want, abs=1e-12)
        assert got[0][0] == 0 and got[-1][1] == k
        assert all(a[1] == b[0] for a, b in zip(got, got[1:]))


def test_optimal_bins_cover_every_employee(spark, data_root):
    from crewlens.plans.people import employee_features
    from crewlens.sources.tables import Tables

    feats = employee_features(Tables(spark, os.path.join(data_root, "sf0.01")).people).cache()
    bins = attrition.attrition_optimal_bins(feats).collect()
    total = feats.count()
    by_feature = {}
    for r in bins:
        by_feature.setdefault(r["feature"], 0)
        by_feature[r["feature"]] += r["n"]
    assert set(by_feature) == set(attrition.OPTIMAL_NUMERIC) | set(attrition.OPTIMAL_CATEGORICAL)
    assert all(v == total for v in by_feature.values())


def test_thousands_of_levels_are_all_kept(spark):
    rows = [(f"level {i:04d}", int(j < i % 5)) for i in range(2000) for j in range(4)] + [("large", i % 2) for i in range(3000)] + [(None, 1)]
    df = spark.createDataFrame(rows, "c string, y int")
    got = optimal_binning.optimal_bins(df, "y", [], ["c"]).orderBy("bin").collect()
    named = [name for r in got if r["bin"] >= 0 for name in r["label"][1:-1].split(", ")]
    assert sorted(named) == sorted({r[0] for r in rows if r[0]})
    assert sum(r["n"] for r in got) == len(rows) and len(got) > 2
