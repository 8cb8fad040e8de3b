"""Reports over time against plain loops, on rows made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from crewlens.operators.groups import groups_by_shared_values
from crewlens.plans import history, retention

DAY = dt.date(2025, 1, 4)


def _people(spark, rows):
    from crewlens.sources.hr_files import PEOPLE_COLUMNS

    df = spark.createDataFrame(rows, "id_win long, hire_date date, termination_date date, terminated string, termination_category string, supervisory_org_subtype string")
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(k).alias(n) for n, k in PEOPLE_COLUMNS.values()])


def test_survival_matches_a_loop_and_reaches_zero(spark):
    hired = dt.date(2024, 1, 15)
    leave = lambda month: dt.date(2024, month, 1)
    rows = [(i, hired, leave(m), "Yes", None, "Store") for i, m in enumerate([2, 2, 5, 9])]
    rows += [(9, hired, leave(3), "Yes", "Involuntary", "Store"), (10, hired, None, "Yes", None, "Store"), (11, leave(6), None, None, None, "DC")]
    got = {r["months"]: r for r in retention.tenure_survival(_people(spark, rows)).collect()}
    left, share = [1, 1, 4, 8], 1.0
    for month in sorted(set(left)):
        at_risk = sum(m >= month for m in left)
        share *= 1 - left.count(month) / at_risk
        assert (got[month]["at_risk"], got[month]["leavers"]) == (at_risk, left.count(month))
        assert math.isclose(got[month]["survival"], share)
    assert share == 0 and len(got) == 3


def test_a_missed_report_date_ends_the_run(spark):
    seen = {1: "AA-AB", 2: "AAAAA"}  # cost centre per report date, "-" without a row
    rows = [(e, DAY + dt.timedelta(7 * i), dt.datetime(2025, 3, 1), c, "Yes") for e, s in seen.items() for i, c in enumerate(s) if c != "-"]
    df = spark.createDataFrame(rows, "employee_id long, report_effective_date date, rec_cre_tms timestamp_ntz, cost_center_id string, active_status string")
    runs = history.assignment_history(df.withColumns({"job_profile": F.lit("x"), "time_type": F.lit(None).cast("string")}))
    got = sorted((r["employee_id"], (r["valid_from"] - DAY).days // 7, r["n_reports"], r["cost_center_id"], r["is_current"]) for r in runs.collect())
    assert got == [(1, 0, 2, "A", False), (1, 3, 1, "A", False), (1, 4, 1, "B", True), (2, 0, 5, "A", True)]


def test_long_chains_and_common_values_form_one_group(spark):
    chain = [(i, v) for i in range(1, 300) for v in (f"{i}", f"{i + 1}")]
    star = [(1000 + i, "common") for i in range(500)]
    df = spark.createDataFrame(chain + star + [(5000, "alone")], "id long, value string")
    groups = {r["id"]: r["group_id"] for r in groups_by_shared_values(df).collect()}
    assert {groups[i] for i in range(1, 300)} == {1}
    assert {groups[1000 + i] for i in range(500)} == {1000} and groups[5000] == 5000


def test_trend_names(spark):
    events = {"flat": [1, 1, 1], "ascending": [1, 1, 2], "descending": [3, 2, 2], "peak": [1, 3, 3, 2], "valley": [3, 1, 2], "mixed": [1, 2, 1, 2]}
    rows = [(name, i, 10, e) for name, es in events.items() for i, e in enumerate(es)]
    got = retention.bin_trends(spark.createDataFrame(rows, "feature string, ordinal int, n long, events long"))
    assert {r["feature"]: r["trend"] for r in got.collect()} == {n: n for n in events}
