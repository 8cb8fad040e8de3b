"""Plan properties: pushdown, no row-at-a-time Python, results independent of partitioning.

Small frames built here are made up for the test.
"""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from crewlens.operators.ranking import global_positions, row_ids
from crewlens.plans import attrition, headcount, loyalty, people
from crewlens.sources.tables import Tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_weekly_report_filters_reach_the_scans(tables):
    plan = _plan(headcount.weekly_headcount(tables.headcount, tables.timecards, tables.fiscal_calendar))
    assert "EqualTo(report_effective_date," in plan
    assert "GreaterThanOrEqual(appl_dt," in plan and "LessThanOrEqual(appl_dt," in plan
    assert "ReadSchema: struct<emple_id:bigint,appl_dt:date,bus_strc_path_desc:string>" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_award_report_filters_reach_the_scans(tables, monkeypatch):
    monkeypatch.setattr(loyalty, "row_ids", lambda df: df.withColumn("row_id", F.lit(1)))
    plan = _plan(loyalty.loyalty_awards(tables.loyalty_txns, tables.loyalty_scans, tables.loyalty_identities,
                                        tables.staff_cards, "2025-02-22"))
    assert "In(scan_cd, [19277,8727])" in plan
    assert plan.count("GreaterThanOrEqual(trans_dt,") == 2


@pytest.mark.parametrize("build", [
    lambda t: people.employee_features(t.people),
    lambda t: attrition.attrition_drivers(people.employee_features(t.people)),
    lambda t: headcount.headcount_latest_load(t.headcount),
    lambda t: loyalty.award_points_by_day(t.loyalty_txns, t.loyalty_scans),
])
def test_no_row_at_a_time_python(tables, build):
    plan = _plan(build(tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, float(i % 3)) for i in range(200)]
    base = spark.createDataFrame([(i, g, s) for i, (g, s) in enumerate(rows)], "id long, g long, s double")
    results = []
    for parts in (1, 3, 11):
        df = base.repartition(parts)
        ranked = global_positions(df, [F.desc("s"), F.asc("id")], group_cols=["g"], count_col="n")
        results.append(sorted((r["id"], r["position"], r["n"]) for r in ranked.collect()))
    assert results[0] == results[1] == results[2]
    by_group = {}
    for i, pos, n in results[0]:
        by_group.setdefault(rows[i][0], []).append(pos)
    assert all(sorted(v) == list(range(len(v))) for v in by_group.values())


def test_row_ids_are_one_to_n(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") % 5)
    ids = sorted(r["row_id"] for r in row_ids(df).collect())
    assert ids == list(range(1, 1001))


def test_positions_with_many_copies(spark, monkeypatch):
    from crewlens.operators import ranking

    # one row repeated far more often than any other; a small chunk size forces the spread path
    monkeypatch.setattr(ranking, "COPY_CHUNK", 7)
    rows = [(1, 0.5)] * 50 + [(2, 0.9), (3, 0.1), (3, 0.1), (4, 0.5)]
    df = spark.createDataFrame(rows, "id long, s double").repartition(3)
    got = ranking.global_positions(df, [F.desc("s"), F.asc("id")], count_col="n").collect()
    assert len(got) == len(rows) and {r["n"] for r in got} == {len(rows)}
    pos = sorted((r["position"], r["id"]) for r in got)
    assert [p for p, _ in pos] == list(range(len(rows)))
    assert [i for _, i in pos] == [2] + [1] * 50 + [4, 3, 3]
    banded = ranking.quantile_rank(df, [F.desc("s"), F.asc("id")])
    from collections import Counter
    assert Counter(r["rank"] for r in banded.collect()) == Counter(
        max(0, (5 * i + len(rows) - 2) // (len(rows) - 1) - 1) for i in range(len(rows)))
