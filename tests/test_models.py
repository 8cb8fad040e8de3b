"""Attrition models against an independent NumPy solution of the same objective."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.operators import model
from crewlens.plans import models
from crewlens.plans.attrition import load_cohort


def newton_logistic(x: np.ndarray, y: np.ndarray, C: float = 1.0, iters: int = 100):
    """Minimise sum(log-loss) + 0.5 |w|^2 / C with an unpenalised intercept."""
    n, k = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(k + 1)
    penalty = np.eye(k + 1) / C
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + penalty @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


@pytest.fixture(scope="module")
def encoded(spark, data_root):
    return models.one_hot_cohort(load_cohort(spark, os.path.join(data_root, "sf0.01"))).cache()


def test_coefficients_match_newton(spark, encoded):
    rows = encoded.select("encoded", "terminated").collect()
    x = np.array([r["encoded"] for r in rows], dtype=float)
    y = np.array([r["terminated"] for r in rows], dtype=float)
    beta = newton_logistic(x, y)
    table = {(r["feature"], r["level"]): r for r in models.attrition_coefficients(encoded).collect()}
    assert table[("intercept", None)]["coefficient"] == pytest.approx(beta[0], abs=1e-6)
    for i, (feature, level) in enumerate(model.encoded_names(models.GROUPS)):
        row = table[(feature, level)]
        assert row["coefficient"] == pytest.approx(beta[i + 1], abs=1e-6)
        odds = np.exp(row["coefficient"])
        assert row["odds"] == pytest.approx(odds, rel=1e-12)
        assert row["probability"] == pytest.approx(odds / (1 + odds), rel=1e-12)

    conf = models.attrition_confusion(encoded).first()
    xa = np.hstack([np.ones((len(x), 1)), x])
    pred = (1 / (1 + np.exp(-xa @ beta)) > 0.5).astype(int)
    assert conf["tp"] == int(((pred == 1) & (y == 1)).sum())
    assert conf["tn"] == int(((pred == 0) & (y == 0)).sum())
    assert conf["accuracy"] == pytest.approx(((pred == y).mean()))

    ext = models.coefficient_extremes(encoded).collect()
    assert sorted((r["side"], r["position"]) for r in ext) == sorted(
        [("top", i) for i in (1, 2, 3)] + [("bottom", i) for i in (1, 2, 3)]
    )
    top1 = [r for r in ext if r["side"] == "top" and r["position"] == 1][0]
    assert top1["coefficient"] == pytest.approx(max(beta[1:]), abs=1e-6)
    assert top1["label"] == f"{top1['feature']}: {top1['level']}"


def test_single_class_fails(spark, encoded):
    with pytest.raises(ValueError):
        models.fit_cohort(encoded.where(F.col("terminated") == 0))


def test_split_shares_near_targets(spark, data_root):
    cohort = load_cohort(spark, os.path.join(data_root, "sf0.1"))
    split = models.split_rows(cohort).distinct()
    shares = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    assert total >= 1000
    for name, target in models.SPLIT_FRACTIONS:
        assert abs(shares.get(name, 0) / total - target) <= 0.03
    # the same id always lands in the same split
    assert split.groupBy("employee_id").count().where("count > 1").count() == 0


def test_sample_per_class_exact_and_seeded(spark, data_root):
    cohort = load_cohort(spark, os.path.join(data_root, "sf0.01"))
    a = models.sample_per_class(cohort, 3, seed=7).collect()
    b = models.sample_per_class(cohort, 3, seed=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["terminated"] for r in a) == [0, 0, 0, 1, 1, 1]
    assert len(set(map(tuple, a))) == 6


def test_sample_per_class_takes_all_when_few(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(1, 1, "a"), (2, 1, "a"), (3, 0, "b"), (3, 0, "b")], "employee_id long, terminated int, x string")
    got = model.sample_per_class(df, "terminated", "employee_id", 3, 1).collect()
    assert sorted(r["employee_id"] for r in got) == [1, 2, 3]


def test_risk_model_and_later_cohort_rank_all_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    risk = models.run_attrition_risk_model(spark, base).cache()
    assert risk.count() == load_cohort(spark, base).count()
    assert {r["rank"] for r in risk.select("rank").distinct().collect()} <= {0, 1, 2, 3, 4}
    top = risk.where("rank = 0").agg(F.min("p_leave")).first()[0]
    bottom = risk.where("rank = 4").agg(F.max("p_leave")).first()[0]
    assert top >= bottom
    later = models.run_score_later_cohort(spark, base)
    assert later.count() == spark.read.parquet(f"{base}/pay_review_current.parquet").count()


def test_woe_model_reports_three_parameters(spark, data_root):
    out = models.run_woe_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert [r["feature"] for r in out] == ["intercept", "market_band_woe", "adjustment_band_woe"]
    for r in out:
        assert r["odds"] == pytest.approx(np.exp(r["coefficient"]))


def test_validation_report_matches_newton_fit(spark, data_root):
    cohort = load_cohort(spark, os.path.join(data_root, "sf0.1"))
    rows = model.hash_split(models.one_hot_cohort(cohort), "employee_id", models.SPLIT_FRACTIONS, models.DEFAULT_SEED)
    data = rows.select("encoded", "terminated", "split").collect()
    train = [r for r in data if r["split"] == "train"]
    held = [r for r in data if r["split"] == "validation"]
    beta = newton_logistic(np.array([r["encoded"] for r in train], float), np.array([r["terminated"] for r in train], float))
    x = np.hstack([np.ones((len(held), 1)), np.array([r["encoded"] for r in held], float)])
    y = np.array([r["terminated"] for r in held])
    pred = (1 / (1 + np.exp(-x @ beta)) > 0.5).astype(int)
    got = models.attrition_model_validation(cohort).first()
    assert got["tn"] + got["fp"] + got["fn"] + got["tp"] == len(held)
    assert got["accuracy"] == pytest.approx((pred == y).mean(), abs=2 / max(len(held), 1))


def test_woe_model_matches_newton_on_its_sample(spark, data_root):
    from crewlens.operators import woe as woe_ops

    cohort = load_cohort(spark, os.path.join(data_root, "sf0.01"))
    enc = models.one_hot_cohort(cohort)
    long = woe_ops.long_levels(enc, [("market_band", F.col("market_band")), ("adjustment_band", F.col("adjustment_band"))], "terminated")
    table = {(r["feature"], r["level"]): r["woe"] for r in woe_ops.woe_table(long, "terminated").collect()}
    rows = []
    for r in enc.select("employee_id", "terminated", "market_band", "adjustment_band").distinct().collect():
        m, a = table.get(("market_band", r["market_band"])), table.get(("adjustment_band", r["adjustment_band"]))
        if m is not None and a is not None and np.isfinite(m) and np.isfinite(a):
            rows.append((r["employee_id"], r["terminated"], m, a))
    # the same seeded choice: the three smallest hashes of each class
    hashed = spark.createDataFrame(rows, "employee_id long, terminated int, m double, a double").select(
        "*", model.unit_hash(F.col("employee_id"), models.DEFAULT_SEED).alias("h")).collect()
    picked = []
    for cls in (0, 1):
        members = sorted((r for r in hashed if r["terminated"] == cls), key=lambda r: (r["h"], r["employee_id"], r["m"], r["a"]))
        picked += members[:3]
    beta = newton_logistic(np.array([[r["m"], r["a"]] for r in picked]), np.array([r["terminated"] for r in picked], float))
    got = {r["feature"]: r["coefficient"] for r in models.woe_model(cohort).collect()}
    assert got["intercept"] == pytest.approx(beta[0], abs=1e-6)
    assert got["market_band_woe"] == pytest.approx(beta[1], abs=1e-6)
    assert got["adjustment_band_woe"] == pytest.approx(beta[2], abs=1e-6)


def test_later_cohort_scores_match_newton_fit(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    cohort = load_cohort(spark, base)
    rows = model.hash_split(models.one_hot_cohort(cohort), "employee_id", models.SPLIT_FRACTIONS, models.DEFAULT_SEED)
    train = rows.where("split = 'train'").select("encoded", "terminated").collect()
    beta = newton_logistic(np.array([r["encoded"] for r in train], float), np.array([r["terminated"] for r in train], float))
    june = models.june_encoded(spark.read.parquet(f"{base}/pay_review_current.parquet")).select("employee_id", "encoded").collect()
    want = {r["employee_id"]: 1 / (1 + np.exp(-(beta[0] + np.dot(beta[1:], r["encoded"])))) for r in june}
    got = {r["employee_id"]: r["p_leave"] for r in models.score_later_cohort(cohort, spark.read.parquet(f"{base}/pay_review_current.parquet")).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-6
