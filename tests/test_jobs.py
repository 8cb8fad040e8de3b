"""Job-level behaviour not covered by a SQL statement."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crewlens.plans import compensation, headcount
from crewlens.sources.tables import Tables
from tests.oracle import rows_of


def test_model_scored_rank_lists_and_export(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "lists")
    lists = compensation.run_attach_rank(spark, base, export_dir=out).cache()
    counts = {r["cohort"]: r["count"] for r in lists.groupBy("cohort").count().collect()}
    t = Tables(spark, base)
    assert counts["june"] == t.pay_review_current.count()
    assert {r["rank"] for r in lists.select("rank").distinct().collect()} == {0, 1, 2, 3, 4}
    # rank 0 holds the highest scores of its cohort
    for cohort in ("february", "june"):
        c = lists.where(F.col("cohort") == cohort)
        assert c.where("rank = 0").agg(F.min("p_leave")).first()[0] >= c.where("rank = 4").agg(F.max("p_leave")).first()[0]
    exported = spark.read.option("header", True).csv(out)
    assert exported.count() == lists.count()
    assert os.path.isdir(os.path.join(out, "cohort=june"))


def test_sample_tables_one_day(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    got = {r["table_name"]: r["copied_rows"] for r in headcount.run_sample_tables(spark, base, on_date="2025-02-22", target_dir=scratch).collect()}
    t = Tables(spark, base)
    want = min(10, t.headcount.where(F.col("report_effective_date") == F.lit(dt.date(2025, 2, 22))).count())
    assert got["headcount"] == want
    copied = spark.read.parquet(os.path.join(scratch, "headcount"))
    assert copied.count() == want and copied.where(F.col("report_effective_date") != F.lit(dt.date(2025, 2, 22))).count() == 0


def test_backfill_latest_week_equals_weekly_report(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = Tables(spark, base)
    back = headcount.weekly_headcount_backfill(t.headcount, t.timecards, t.fiscal_calendar)
    latest = headcount.latest_report_date(t.headcount)
    week = back.where(F.col("report_date") == F.lit(latest)).drop("report_date")
    report = headcount.weekly_headcount(t.headcount, t.timecards, t.fiscal_calendar)
    assert rows_of(week.toPandas()) == rows_of(report.toPandas())
    assert back.select("report_date").distinct().count() == t.headcount.select("report_effective_date").distinct().count()


REPORT_COLUMNS = {
    "board_profile": ["management_board", "n", "attrition", "mean_p_leave", "mean_rate", "mean_adjustment"],
    "profile_change": ["management_board", "rank", "n", "mean_p_leave", "mean_rate", "prior_attrition",
                       "prior_p_leave", "prior_rate", "score_change", "rate_change", "rate_change_pct"],
    "scenario_bands": ["scenario", "management_board", "rank", "band", "n"],
    "adjustment_bands": ["management_board", "rank", "band", "n", "mean_rate"],
    "scenario_means": ["scenario", "management_board", "rank", "n", "mean_increase_pct"],
    "compare_ranks": ["management_board", "february_rank", "june_rank", "n", "mean_june_rate", "mean_feb_adjustment"],
    "adjustment_by_rank": ["rank", "terminated", "received_adjustment", "n", "mean_raise_pct", "min_raise_pct", "max_raise_pct"],
    "rank_backtest": ["rank", "n_active", "n_leavers", "leaver_pct"],
    "unit_outcomes": ["unit_code", "employee_id", "terminated", "p_leave", "rank"],
    "active_risk": ["potential", "performance", "n", "mean_p_leave", "top_talent_share", "hipo_share", "hot_skill_share"],
}


@pytest.mark.parametrize("name", sorted(REPORT_COLUMNS))
def test_model_scored_reports_have_report_columns(spark, data_root, name):
    got = getattr(compensation, f"run_{name}")(spark, os.path.join(data_root, "sf0.01"))
    assert got.columns == REPORT_COLUMNS[name]
    assert got.count() > 0


def test_backfill_clears_weeks_without_staff_and_keeps_others(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.01")
    base, output = os.path.join(scratch, "tables"), os.path.join(scratch, "report")
    os.makedirs(base)
    for name in ("timecards", "fiscal_calendar"):
        os.symlink(f"{source}/{name}.parquet", f"{base}/{name}.parquet")
    before = headcount.run_weekly_headcount_backfill(spark, source, output=output)
    counts = {r["report_date"]: r["count"] for r in before.groupBy("report_date").count().collect()}
    emptied, kept, *others = sorted(counts)
    # the second run knows two weeks, and everybody of the first one works in store support
    staff = Tables(spark, source).headcount.where(F.col("report_effective_date").isin(emptied, kept))
    support = F.when(F.col("report_effective_date") == F.lit(emptied), "Yes").otherwise(F.col("store_support_colleague"))
    staff.withColumn("store_support_colleague", support).write.parquet(f"{base}/headcount.parquet")
    again = headcount.run_weekly_headcount_backfill(spark, base, output=output)
    assert {r["report_date"]: r["count"] for r in again.groupBy("report_date").count().collect()} == {kept: counts[kept]}
    stored = spark.read.parquet(output).groupBy("report_date").count().collect()
    assert {r["report_date"]: r["count"] for r in stored} == {day: counts[day] for day in (kept, *others)}
