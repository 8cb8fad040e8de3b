"""What the weekly snapshots say about employees over time.

A snapshot row states where an employee stood on one report date.  These jobs
read the whole history: how long an assignment lasted, what later loads
corrected, and who still appears at work after leaving.

Every job first reduces the rows to one value per employee and date with an
aggregation that combines on the map side, so repeated rows and reloads never
reach a window.  The windows then hold one employee's dates, at most one a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.plans.people import dedupe_people
from crewlens.sources.tables import Tables

STATE_COLUMNS = ("cost_center_id", "job_profile", "time_type", "active")


def is_active():
    """True when the active status reads "yes" in any case; outer spaces count, NULL is false."""
    return F.coalesce(F.lower("active_status") == F.lit("yes"), F.lit(False))


def employee_states(headcount: DataFrame) -> DataFrame:
    """One row per employee and report date: the state that the latest load gives.

    Rows of one load that contradict each other count by their least state,
    columns compared in the order of ``STATE_COLUMNS``, NULLs first.
    """
    newest_first = -F.unix_micros(F.col("rec_cre_tms").cast("timestamp"))
    state = F.struct(newest_first.alias("_age"), *STATE_COLUMNS[:-1], is_active().alias("active"))
    return (
        headcount.groupBy("employee_id", F.col("report_effective_date").alias("report_date"))
        .agg(F.min(state).alias("_s"))
        .select("employee_id", "report_date", *[f"_s.{c}" for c in STATE_COLUMNS])
    )


def numbered_dates(headcount: DataFrame) -> DataFrame:
    """The distinct report dates, numbered from 1, with a mark on the latest.

    One row per report date, so its size follows the length of the history
    and not the number of employees.
    """
    dates = headcount.select(F.col("report_effective_date").alias("report_date")).distinct()
    order = Window.orderBy("report_date")
    return dates.select(
        "report_date",
        F.row_number().over(order).alias("date_no"),
        F.lead("report_date").over(order).isNull().alias("is_latest"),
    )


def assignment_history(headcount: DataFrame) -> DataFrame:
    """Each employee's runs of successive report dates with the same cost centre, job, time type and status.

    Within equal states, the date number less the row number stays the same
    as long as no report date is missing, so it names the run.  A report date
    without the employee ends the run, also when the same state returns.
    """
    dated = employee_states(headcount).join(F.broadcast(numbered_dates(headcount)), "report_date")
    within = Window.partitionBy("employee_id", *STATE_COLUMNS).orderBy("date_no")
    runs = dated.withColumn("_run", F.col("date_no") - F.row_number().over(within))
    return runs.groupBy("employee_id", *STATE_COLUMNS, "_run").agg(
        F.min("report_date").alias("valid_from"),
        F.max("report_date").alias("valid_to"),
        F.count(F.lit(1)).alias("n_reports"),
        F.max("is_latest").alias("is_current"),
    ).select("employee_id", "valid_from", "valid_to", "n_reports", *STATE_COLUMNS, "is_current")


# Columns that identify a load, and the file name, which differs between loads without being a correction.
LOAD_KEYS = ("employee_id", "report_effective_date", "rec_cre_tms")
NOT_COMPARED = (*LOAD_KEYS, "src_file_nm")


def headcount_corrections(headcount: DataFrame) -> DataFrame:
    """Every value that a later load of the same employee and report date changed.

    Only employee dates with several loads can hold corrections.  They are
    found from the three key columns alone; the wide rows of all other dates
    are dropped before they are compared.  A load whose rows differ counts by
    its least row.
    """
    compared = [c for c in headcount.columns if c not in NOT_COMPARED]
    key = ["employee_id", "report_effective_date"]
    reloaded = headcount.groupBy(*key).agg(
        F.min("rec_cre_tms").alias("_first"), F.max("rec_cre_tms").alias("_last")
    ).where("_first < _last").select(*key)
    loads = headcount.join(reloaded, key, "left_semi").groupBy(*LOAD_KEYS).agg(
        F.min(F.struct(*compared)).alias("_new")
    )
    before = F.lag("_new").over(Window.partitionBy(*key).orderBy("rec_cre_tms"))
    pairs = loads.withColumn("_old", before).where(F.col("_old").isNotNull())
    values = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"),
                 F.col(f"_new.{c}").cast("string").alias("new_value"))
        for c in compared
    ])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select(
        "employee_id",
        F.col("report_effective_date").alias("report_date"),
        F.col("rec_cre_tms").cast("timestamp_ntz").alias("loaded_at"),
        F.inline(changed),
    )


def active_dates(headcount: DataFrame) -> DataFrame:
    """Distinct employees and report dates whose latest load has an active row."""
    latest = headcount.groupBy("employee_id", F.col("report_effective_date").alias("seen")).agg(
        F.max(F.struct("rec_cre_tms", is_active().alias("active"))).alias("_l"))
    return latest.where("_l.active").select("employee_id", "seen")


def source_conflicts(people: DataFrame, headcount: DataFrame, timecards: DataFrame) -> DataFrame:
    """Employees who appear active or punch time after their exit, or whom the HR master does not know.

    Sightings shrink to distinct dates per employee before they meet the
    master, so a badge that holds a large share of the punches joins as a few
    hundred rows.  The day of the exit itself is no conflict.
    """
    master = dedupe_people(people).select(
        F.col("id_win").alias("employee_id"),
        F.lit(True).alias("_known"),
        (F.col("terminated") == "Yes").alias("_left"),
        "termination_date",
    )
    punched = timecards.select(F.col("emple_id").alias("employee_id"), F.col("appl_dt").alias("seen")).distinct()
    sightings = active_dates(headcount).withColumn("source", F.lit("headcount")).unionByName(
        punched.withColumn("source", F.lit("timecards")))
    reason = F.when(F.col("_known").isNull(), F.lit("not_in_master")).when(
        F.col("_left") & (F.col("termination_date") < F.col("seen")), F.lit("after_exit"))
    return (
        sightings.join(master, "employee_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("employee_id", "source", "reason")
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            F.min("seen").alias("first_date"),
            F.max("seen").alias("last_date"),
            F.max("termination_date").alias("termination_date"),
        )
    )


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_assignment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return assignment_history(Tables(spark, base_dir).headcount)


def run_headcount_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return headcount_corrections(Tables(spark, base_dir).headcount)


def run_source_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return source_conflicts(t.people, t.headcount, t.timecards)
