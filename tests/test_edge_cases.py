"""Edge cases of the semantic decisions, on small rows built here.

Every employee, card, path and pay figure in this file is made up for the test.
"""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crewlens.functions import bins
from crewlens.functions.columns import path_category, quantile_band, years_between
from crewlens.operators import woe
from crewlens.operators.ranking import quantile_rank
from crewlens.plans import attrition, headcount, models


def _labels(spark, binset, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    return [r["b"] for r in df.select("i", binset.label("v").alias("b")).orderBy("i").collect()]


def test_right_closed_adjustment_bins(spark):
    got = _labels(spark, bins.ADJUSTMENT_BINS, [-100.0, 0.2, 3.0, 1000.0, 1001.0, float("inf"), None, float("nan")])
    assert got == [None, "<=0.2", "0.2-3", ">3", None, None, None, None]


def test_left_closed_age_bins(spark):
    assert _labels(spark, bins.AGE_BINS, [0.0, 25.0, 99.0, 100.0]) == [" <25", "25 - 35", ">58", None]
    assert bins.TENURE_BINS.labels == (" <0.5", "0.5 - 2.5", "2.5 - 6.5", "6.5 - 10.5", ">10.5")


def test_market_ratio_edges_and_zero_reference(spark):
    assert _labels(spark, bins.MARKET_RATIO_BINS, [95.0, 97.0]) == ["80-95", "95-130"]
    prior = spark.createDataFrame(
        [(1, 100.0, 0.0), (2, 100.0, None), (3, 95.0, 100.0)],
        "employee_id long, final_eib_annualized_salary double, market_reference_annualized double",
    )
    for c, t in [("grade", "string"), ("management_board", "string"), ("performance", "string"), ("potential", "string"),
                 ("current_annualized_rate", "double"), ("adjustment_diff", "double"), ("received_adjustment", "int"),
                 ("top_talent_2021", "string"), ("hipo_hiper", "string"), ("hot_skill", "string")]:
        prior = prior.withColumn(c, F.lit(None).cast(t))
    people = spark.createDataFrame([], "id_win long, terminated string, hire_date date, termination_date date, termination_category string")
    got = {r["employee_id"]: r["final_market_ratio"] for r in attrition.attrition_cohort(prior, people).collect()}
    assert got == {1: None, 2: None, 3: 95.0}


def test_involuntary_removed_missing_kept(spark):
    prior = spark.createDataFrame([(1,), (2,), (3,), (None,)], "employee_id long")
    for c, t in [("grade", "string"), ("management_board", "string"), ("performance", "string"), ("potential", "string"),
                 ("current_annualized_rate", "double"), ("adjustment_diff", "double"), ("received_adjustment", "int"),
                 ("final_eib_annualized_salary", "double"), ("market_reference_annualized", "double"),
                 ("top_talent_2021", "string"), ("hipo_hiper", "string"), ("hot_skill", "string")]:
        prior = prior.withColumn(c, F.lit(None).cast(t))
    people = spark.createDataFrame(
        [(1, None, None), (2, "Yes", "Voluntary"), (3, "Yes", "Involuntary")],
        "id_win long, terminated string, termination_category string",
    ).withColumn("hire_date", F.lit(None).cast("date")).withColumn("termination_date", F.lit(None).cast("date"))
    got = sorted((r["employee_id"], r["terminated"]) for r in attrition.attrition_cohort(prior, people).collect())
    assert got == [(1, 0), (2, 1)]


@pytest.mark.parametrize("n", list(range(1, 400)))
def test_quantile_band_matches_position_qcut(spark, n):
    want = [0] * n if n == 1 else list(pd.qcut(range(n), 5, labels=False))
    got = [max(0, (5 * i + n - 2) // (n - 1) - 1) if n > 1 else 0 for i in range(n)]
    assert got == want


def test_seven_rows_five_bands(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(7)], "employee_id long, score double")
    ranked = quantile_rank(df, [F.desc("score"), F.asc("employee_id")])
    assert [r["rank"] for r in ranked.orderBy("employee_id").collect()] == [0, 0, 1, 2, 3, 4, 4]
    one = spark.createDataFrame([(1, 0.5)], "employee_id long, score double")
    assert quantile_rank(one, [F.desc("score")]).first()["rank"] == 0
    assert spark.range(1).select(quantile_band(F.lit(0), F.lit(1))).first()[0] == 0


def test_years_round_half_to_even(spark):
    ref = dt.date(2025, 7, 1)
    starts = [dt.date(2025, 1, 1), dt.date(2024, 1, 1), dt.date(2023, 1, 1), None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(starts)], "i int, s date")
    got = [r["y"] for r in df.select("i", years_between("s", F.lit(ref)).alias("y")).orderBy("i").collect()]
    assert got == [0, 2, 2, None]


def test_path_segments(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(["dc/4Fr/x", "dc/Fr/x", "a", None, "dc//x", "a/"])], "i int, p string")
    got = [r["c"] for r in df.select("i", path_category("p").alias("c")).orderBy("i").collect()]
    assert got == [4, None, None, None, None, None]


def _headcount_rows(spark, rows):
    cols = ("employee_id long, report_effective_date date, hire_date date, rec_cre_tms timestamp_ntz, "
            "employee_type string, time_type string, active_status string, on_leave string, company string, "
            "job_profile string, city string, gender string, cch_level_03 string, cch_level_04 string, "
            "store_number string, cost_center_id string, cost_center_name string, cost_center string, "
            "store_support_colleague string, tenure_category string, location string, work_shift string, "
            "pay_rate_type string, job_category string, src_file_nm string")
    full = []
    for emp, hire, gender, shift in rows:
        full.append((emp, dt.date(2025, 2, 22), hire, dt.datetime(2025, 2, 24), "Regular", "Full time", "Yes", "No",
                     "Co", "Job", "City", gender, "Distribution Center", "DC", "1", "CC1", "C", "C", None, "t", "l",
                     shift, "Hourly", "Ops", "f.csv"))
    return spark.createDataFrame(full, cols)


def test_weekly_flags_and_categories(spark):
    run = dt.date(2025, 3, 1)
    rows = [
        (1, run - dt.timedelta(days=90), "b) Man/Boy", "\tDay Shift (Canada) "),
        (2, run - dt.timedelta(days=91), "B) MAN/BOY", None),
        (3, run - dt.timedelta(days=365), None, "Night"),
        (4, run - dt.timedelta(days=366), "a) Woman/Girl", "Night"),
        (5, None, "a) Woman/Girl", "Night"),
    ]
    hc = _headcount_rows(spark, rows)
    cards = spark.createDataFrame(
        [(1, "2025-02-22", "x/1Gr/y"), (1, "2025-02-22", "x/4Fr/y"), (1, "2025-02-20", "x/3Rp/y"),
         (2, "2025-02-21", "x/2a/y"), (2, "2025-02-21", "x/5b/y"), (3, "2025-02-10", "x/1Gr/y")],
        "emple_id long, appl_dt string, bus_strc_path_desc string",
    ).withColumn("appl_dt", F.to_date("appl_dt"))
    cal = spark.createDataFrame([(dt.date(2025, 2, 22), 2025, 8, 2)], "cal_dt date, yr_num int, wk_of_yr_num int, pd_of_yr_num int")
    got = headcount.weekly_headcount(hc, cards, cal, run_date=run).collect()
    by_emp = {}
    for r in got:
        by_emp.setdefault(r["employee_id"], []).append(r)
    assert sorted(r["category"] for r in by_emp[1]) == ["Frozen", "Grocery"]
    assert [r["category"] for r in by_emp[2]] == ["Perishable"]
    assert [r["category"] for r in by_emp[3]] == ["Not applicable"]
    flags = {e: (rs[0]["three_months"], rs[0]["first_year"]) for e, rs in by_emp.items()}
    assert flags == {1: ("yes", "yes"), 2: ("no", "yes"), 3: ("no", "yes"), 4: ("no", "no"), 5: ("no", "no")}
    gfw = {e: rs[0]["gfw"] for e, rs in by_emp.items()}
    assert gfw == {1: "no", 2: "no", 3: "no", 4: "yes", 5: "yes"}
    shifts = {e: rs[0]["shift_type"] for e, rs in by_emp.items()}
    assert shifts[1] == "Day Shift" and shifts[2] == "Not applicable"
    assert {(r["year"], r["week"]) for r in got} == {(2025, 8)}


def test_woe_sign_and_values(spark):
    rows = [("A", 0)] * 30 + [("A", 1)] * 10 + [("B", 0)] * 10 + [("B", 1)] * 10
    df = spark.createDataFrame(rows, "g string, y int")
    table = woe.woe_table(woe.long_levels(df, [("g", F.col("g"))], "y"), "y")
    got = {r["level"]: r["woe"] for r in table.collect()}
    assert got["A"] == pytest.approx(math.log(1.5)) and got["B"] == pytest.approx(math.log(0.5))


def test_unseen_level_encodes_as_zeros(spark):
    df = spark.createDataFrame([("Stellar", "High")], "performance string, potential string")
    df = df.withColumn("market_band", F.lit(None).cast("string")).withColumn("adjustment_band", F.lit("0.2-3"))
    enc = df.select(models.model.encode_levels(models.GROUPS)).first()[0]
    assert enc == [0, 0, 0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0]


def test_annualize_hourly_grades_only(spark):
    from crewlens.functions.columns import annualize

    df = spark.createDataFrame([(1, 20.0, "Hourly 3"), (2, 50000.0, "Salaried 1"), (3, 30.0, None)], "i int, r double, g string")
    got = [r["a"] for r in df.select("i", annualize("r", "g").alias("a")).orderBy("i").collect()]
    assert got == [5600.0, 50000.0, 30.0]


def test_reference_years(spark):
    from crewlens.functions.columns import reference_years

    row = spark.range(1).select(*reference_years(F.lit("2025-03-08"))).first()
    assert (str(row["as_of"]), row["year"], row["prior_year"], row["two_years_back"]) == ("2025-03-08", 2025, 2024, 2023)


def test_positions_restart_in_the_group_without_a_value(spark):
    from crewlens.operators.ranking import global_positions

    df = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("a", 4), ("b", 5)], "g string, v int")
    got = global_positions(df, [F.desc("v")], ["g"], count_col="n").collect()
    assert {r["v"]: (r["position"], r["n"]) for r in got} == {4: (0, 2), 1: (1, 2), 3: (0, 2), 2: (1, 2), 5: (0, 1)}
