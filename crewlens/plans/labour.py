"""Hours that staff punched: per fiscal week and department, and against their schedules.

Timecards are delivered repeatedly, so equal rows count once.  Hours are then
summed per employee before anything is joined; an employee with a large share
of the punches enters the joins as one row per day or week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.columns import department_label, path_category
from crewlens.plans.headcount import REPORT_WINDOW_DAYS
from crewlens.plans.history import employee_states
from crewlens.plans.people import dedupe_people
from crewlens.sources.tables import Tables

WORKED_PAY_CODES = ("REG", "OT")  # regular hours and overtime


def number_or_zero(c: str):
    """The value, with NULL and NaN as 0."""
    return F.when(F.isnan(c) | F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c))


def labour_hours(timecards: DataFrame, calendar: DataFrame, headcount: DataFrame) -> DataFrame:
    """Hours and employees per fiscal week, department category and pay code.

    ``unknown_hours`` is the part punched by ids that never occur in
    ``headcount``.  Days outside the calendar form a group without week.
    """
    weeks = F.broadcast(calendar.select(
        F.col("cal_dt").alias("appl_dt"),
        F.col("yr_num").cast("int").alias("year"),
        F.col("wk_of_yr_num").cast("int").alias("week"),
    ))  # the calendar has a row per day and does not grow with the punches
    keys = ["year", "week", "category", "paycd_nm"]
    daily = (
        timecards.distinct()
        .groupBy("emple_id", "appl_dt", department_label(path_category("bus_strc_path_desc")).alias("category"), "paycd_nm")
        .agg(F.sum(number_or_zero("hrs_qty")).alias("hours"))
    )
    per_employee = daily.join(weeks, "appl_dt", "left").groupBy(*keys, "emple_id").agg(F.sum("hours").alias("hours"))
    known = headcount.select(F.col("employee_id").alias("emple_id")).distinct().withColumn("known", F.lit(True))
    return per_employee.join(known, "emple_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.sum("hours").alias("hours"),
        F.sum(F.when(F.col("known").isNull(), F.col("hours")).otherwise(F.lit(0.0))).alias("unknown_hours"),
    )


def hours_against_schedule(
    headcount: DataFrame, timecards: DataFrame, people: DataFrame, pay_codes: Sequence[str] = WORKED_PAY_CODES
) -> DataFrame:
    """Punched against scheduled hours of active staff per weekly report and cost centre.

    A report covers its date and the six days before it.  Scheduled hours
    count only for staff with a punch in ``pay_codes``, so that absences do
    not look like understaffing.
    """
    staff = employee_states(headcount).where("active").select("report_date", "employee_id", "cost_center_id")
    dates = headcount.select(F.col("report_effective_date").alias("report_date")).distinct()
    days = dates.select("report_date", F.explode(F.sequence(
        F.date_sub("report_date", REPORT_WINDOW_DAYS), F.col("report_date"))).alias("appl_dt"))
    punched = (
        timecards.where(F.col("paycd_nm").isin(*pay_codes)).distinct()
        .groupBy(F.col("emple_id").alias("employee_id"), "appl_dt")
        .agg(F.sum(number_or_zero("hrs_qty")).alias("hours"))
        .join(F.broadcast(days), "appl_dt")  # seven rows per report date
        .groupBy("employee_id", "report_date").agg(F.sum("hours").alias("punched"))
    )
    schedule = dedupe_people(people).select(
        F.col("id_win").alias("employee_id"), number_or_zero("scheduled_weekly_hours").alias("scheduled"))
    zero = F.lit(0.0)
    return (
        staff.join(punched, ["employee_id", "report_date"], "left")
        .join(schedule, "employee_id", "left")
        .groupBy("report_date", "cost_center_id")
        .agg(
            F.count(F.lit(1)).alias("n_staff"),
            F.count("punched").alias("n_punched"),
            F.sum(F.when(F.col("punched").isNotNull(), F.coalesce("scheduled", zero)).otherwise(zero)).alias("scheduled_hours"),
            F.sum(F.coalesce("punched", zero)).alias("punched_hours"),
        )
    )


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_labour_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return labour_hours(t.timecards, t.fiscal_calendar, t.headcount)


def run_hours_against_schedule(
    spark: SparkSession, base_dir: str, pay_codes: Sequence[str] = WORKED_PAY_CODES
) -> DataFrame:
    t = Tables(spark, base_dir)
    return hours_against_schedule(t.headcount, t.timecards, t.people, pay_codes)
