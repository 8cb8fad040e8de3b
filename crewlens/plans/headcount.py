"""Weekly headcount jobs.

The weekly report lists distribution-centre staff of the latest headcount
snapshot with their shift, the department category they punched on their
latest work day of the report week, tenure flags and a gender flag.

Plan shape: the report date is read once as a scalar, so both fact tables are
filtered by literals that reach the Parquet scans (and prune date partitions).
Timecards are reduced per employee with one partially-aggregated
``collect_set`` of (date, code) pairs, so an employee holding a large share of
the punches (such as the unmatched-badge id) collapses map-side before the
shuffle.  The calendar does not grow with the data and is broadcast.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.columns import (
    NOT_APPLICABLE,
    department_label,
    path_category,
    strip_token,
)
from crewlens.session import job_dir
from crewlens.sources import writers
from crewlens.sources.tables import Tables

REPORT_WINDOW_DAYS = 6  # the report week: report date minus six days through the report date

WEEKLY_COLUMNS = [
    "year", "week", "cost_center_id", "time_type", "shift_type", "category", "gfw",
    "three_months", "first_year", "employee_id", "on_leave", "hire_date",
    "pay_rate_type", "job_category",
]


def _date_lit(d) -> Column:
    return F.lit(d).cast("date")


def latest_report_date(headcount: DataFrame) -> dt.date | None:
    """The greatest report date of the snapshot table (one scalar)."""
    return headcount.agg(F.max("report_effective_date")).first()[0]


def latest_partition_date(table: DataFrame, col: str = "report_effective_date") -> dt.date | None:
    """The greatest value of a date partition column, read from the file listing alone.

    Only for a table read as it is stored (no filters): when every file sits
    under a ``col=yyyy-MM-dd`` folder the answer needs no data scan.  Returns
    None when the table is not partitioned that way.
    """
    files = table.inputFiles()
    pattern = re.compile(rf"/{re.escape(col)}=(\d{{4}}-\d{{2}}-\d{{2}})/")
    found = [pattern.search(f) for f in files]
    if not files or not all(found):
        return None
    return max(dt.date.fromisoformat(m.group(1)) for m in found)


def reporting_period(headcount: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row: the report week ending on the latest report date, with its fiscal year, week and period."""
    latest = headcount.agg(F.max("report_effective_date").alias("to_date"))
    cal = F.broadcast(
        calendar.select(
            F.col("cal_dt"),
            F.col("yr_num").cast("int").alias("year"),
            F.col("wk_of_yr_num").cast("int").alias("week"),
            F.col("pd_of_yr_num").cast("int").alias("period"),
        )
    )
    return latest.join(cal, latest.to_date == cal.cal_dt, "left").select(
        F.date_sub("to_date", REPORT_WINDOW_DAYS).alias("from_date"),
        "to_date",
        F.col("to_date").alias("reporting_date"),
        "year",
        "week",
        "period",
    )


def _latest_codes(coded: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, every (date, code) on the key's greatest date.

    ``collect_set`` aggregates partially on the map side, so the shuffled
    state per key is at most one entry per (date, code) pair.
    """
    pairs = coded.groupBy(*keys).agg(F.collect_set(F.struct("appl_dt", "category")).alias("_s"))
    pairs = pairs.withColumn("_m", F.array_max(F.transform("_s", lambda x: x["appl_dt"])))
    latest = pairs.select(*keys, F.explode(F.filter("_s", lambda x: x["appl_dt"] == F.col("_m"))).alias("_p"))
    return latest.select(*keys, F.col("_p.appl_dt").alias("appl_dt"), F.col("_p.category").alias("category"))


def latest_timecard_category(timecards: DataFrame, to_date) -> DataFrame:
    """Department codes each employee punched on their latest work day of the report week.

    Window: ``to_date`` minus six days through ``to_date``.  Ties on the
    latest day all survive, so an employee with two codes gets two rows.
    """
    end = _date_lit(to_date)
    coded = timecards.where(
        F.col("appl_dt").between(F.date_sub(end, REPORT_WINDOW_DAYS), end)
    ).select("emple_id", "appl_dt", path_category("bus_strc_path_desc").alias("category"))
    return _latest_codes(coded, ["emple_id"])


def _dc_staff(headcount: DataFrame) -> DataFrame:
    """Active distribution-centre staff that are not store support (case-insensitive, untrimmed)."""
    return headcount.where(
        (F.lower("cch_level_03") == F.lit("distribution center"))
        & (F.lower("active_status") == F.lit("yes"))
        & F.col("store_support_colleague").isNull()
    )


def _yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("yes")).otherwise(F.lit("no"))


def _report_columns(run_date: Column) -> list[Column]:
    days = F.datediff(run_date, F.col("hire_date"))
    yes_no = _yes_no
    return [
        F.col("year").cast("int").alias("year"),
        F.col("week").cast("int").alias("week"),
        "cost_center_id",
        "time_type",
        F.coalesce(strip_token("work_shift", "(Canada)"), F.lit(NOT_APPLICABLE)).alias("shift_type"),
        department_label("category").alias("category"),
        yes_no(F.lower("gender") != F.lit("b) man/boy")).alias("gfw"),
        yes_no(days <= 90).alias("three_months"),
        yes_no(days <= 365).alias("first_year"),
        "employee_id",
        "on_leave",
        "hire_date",
        "pay_rate_type",
        "job_category",
    ]


def _calendar_week(calendar: DataFrame) -> DataFrame:
    return F.broadcast(
        calendar.select(
            F.col("cal_dt").alias("_cal_dt"),
            F.col("yr_num").alias("year"),
            F.col("wk_of_yr_num").alias("week"),
        )
    )


def weekly_headcount(
    headcount: DataFrame,
    timecards: DataFrame,
    calendar: DataFrame,
    run_date=None,
    report_date=None,
) -> DataFrame:
    """The weekly distribution-centre report for the latest snapshot.

    ``run_date`` is the day tenure is measured to (default today);
    ``report_date`` defaults to the latest report date of ``headcount``.
    """
    r = report_date if report_date is not None else latest_report_date(headcount)
    run = _date_lit(run_date) if run_date is not None else F.current_date()
    staff = _dc_staff(headcount.where(F.col("report_effective_date") == _date_lit(r)))
    codes = latest_timecard_category(timecards, r).select("emple_id", "category")
    joined = staff.join(codes, staff.employee_id == codes.emple_id, "left")
    with_week = joined.join(
        _calendar_week(calendar), F.col("report_effective_date") == F.col("_cal_dt"), "left"
    )
    return with_week.select(*_report_columns(run)).distinct()


def weekly_headcount_backfill(
    headcount: DataFrame, timecards: DataFrame, calendar: DataFrame, run_date=None
) -> DataFrame:
    """The weekly report for every report date of the snapshot history, with ``report_date``.

    Each timecard row is matched to the report weeks that contain its date
    through a small (report date, day) table of seven days per report date,
    an equi-join instead of a range join.
    """
    run = _date_lit(run_date) if run_date is not None else F.current_date()
    dates = headcount.select(F.col("report_effective_date").alias("report_date")).distinct()
    week_days = dates.select(
        "report_date",
        F.explode(F.sequence(F.date_sub("report_date", REPORT_WINDOW_DAYS), F.col("report_date"))).alias("_day"),
    )
    # seven rows per distinct report date: bounded by the length of the history, not its volume
    coded = timecards.select(
        "emple_id", "appl_dt", path_category("bus_strc_path_desc").alias("category")
    ).join(F.broadcast(week_days), F.col("appl_dt") == F.col("_day")).drop("_day")
    codes = _latest_codes(coded, ["report_date", "emple_id"]).select("report_date", "emple_id", "category")

    staff = _dc_staff(headcount).withColumnRenamed("report_effective_date", "report_date")
    joined = staff.join(
        codes,
        (staff.report_date == codes.report_date) & (staff.employee_id == codes.emple_id),
        "left",
    ).drop(codes.report_date)
    with_week = joined.join(_calendar_week(calendar), F.col("report_date") == F.col("_cal_dt"), "left")
    return with_week.select("report_date", *_report_columns(run)).distinct()


def headcount_latest_load(headcount: DataFrame) -> DataFrame:
    """Per (employee, report date) keep only rows of the latest load, exact repeats removed.

    Exact repeats are merged first (combined on the map side, so even a row
    repeated for a large share of the table shrinks to one before any
    shuffle); the window then only sees distinct rows.
    """
    from pyspark.sql import Window

    rows = headcount.distinct()
    w = Window.partitionBy("employee_id", "report_effective_date")
    latest = rows.withColumn("_last", F.max("rec_cre_tms").over(w)).where(
        F.col("rec_cre_tms") == F.col("_last")
    )
    return latest.drop("_last")


def load_audit(headcount: DataFrame) -> DataFrame:
    """Per loaded file: rows, employees, report-date range, load times and exact repeats."""
    distinct_rows = headcount.groupBy(*headcount.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy("src_file_nm").agg(
        F.sum("_copies").alias("n_rows"),
        F.count_distinct("employee_id").alias("n_employees"),
        F.min("report_effective_date").alias("min_report_date"),
        F.max("report_effective_date").alias("max_report_date"),
        F.min("rec_cre_tms").alias("first_loaded"),
        F.max("rec_cre_tms").alias("last_loaded"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_exact_repeats"),
    )


# Date column used by the optional one-day filter of the access smoke test.
SAMPLE_DATE_COLUMNS = {
    "headcount": "report_effective_date",
    "timecards": "appl_dt",
    "loyalty_txns": "trans_dt",
    "loyalty_scans": "trans_dt",
    "loyalty_identities": "enrl_dt",
}


def sample_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target_dir: str,
    n: int = 10,
    on_date=None,
) -> DataFrame:
    """Copy the first ``n`` rows (all columns ascending, NULLs first) of each table.

    Each copy replaces ``target_dir/<name>``.  Returns one row per table with
    the number of rows copied.  Sorting uses a top-k per partition, never a
    full sort.
    """
    counts = []
    for name, df in tables.items():
        if on_date is not None and name in SAMPLE_DATE_COLUMNS:
            df = df.where(F.col(SAMPLE_DATE_COLUMNS[name]) == _date_lit(on_date))
        first = df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
        path = f"{target_dir}/{name}"
        writers.overwrite_table(first, path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("copied_rows")).select(
                F.lit(name).alias("table_name"), "copied_rows"
            )
        )
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_reporting_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reporting_period(t.headcount, t.fiscal_calendar)


def stored_report_date(headcount: DataFrame) -> dt.date | None:
    """Latest report date of a stored headcount table: from its folders when partitioned by date."""
    found = latest_partition_date(headcount)
    return found if found is not None else latest_report_date(headcount)


def run_latest_timecard_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return latest_timecard_category(t.timecards, stored_report_date(t.headcount))


def run_weekly_headcount(spark: SparkSession, base_dir: str, run_date=None, output: str | None = None) -> DataFrame:
    """Build the weekly report and replace the weekly output table with it."""
    t = Tables(spark, base_dir)
    headcount = t.headcount
    report = weekly_headcount(headcount, t.timecards, t.fiscal_calendar, run_date, stored_report_date(headcount))
    target = output or f"{job_dir(spark, 'weekly_headcount')}/report"
    writers.overwrite_table(report, target)
    return spark.read.parquet(target)


def run_weekly_headcount_backfill(
    spark: SparkSession, base_dir: str, run_date=None, output: str | None = None
) -> DataFrame:
    """Rebuild every report week and replace only the report-date partitions computed.

    A date whose report has no rows ends up empty; dates that ``headcount`` does not hold stay as they are.
    """
    t = Tables(spark, base_dir)
    report = weekly_headcount_backfill(t.headcount, t.timecards, t.fiscal_calendar, run_date)
    target = output or f"{job_dir(spark, 'weekly_headcount_backfill', fresh=True)}/report"
    computed = t.headcount.select(F.col("report_effective_date").alias("report_date")).distinct()
    if output and writers.path_exists(spark, target):
        # the folder may hold rows of earlier runs for dates that have none now; one row per report week
        report = report.persist()
        emptied = computed.where("report_date is not null").join(report, "report_date", "left_anti").collect()
        for (day,) in emptied:
            writers.overwrite_table(report.drop("report_date").limit(0), f"{target}/report_date={day}")
    writers.replace_partitions(report, target, ["report_date"])
    report.unpersist()
    # an output folder may hold further dates from earlier runs
    schema = report.select(*WEEKLY_COLUMNS, "report_date").schema
    stored = spark.read.schema(schema).parquet(target).select("report_date", *WEEKLY_COLUMNS)
    return stored.join(F.broadcast(computed), "report_date", "left_semi")


def run_headcount_latest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return headcount_latest_load(Tables(spark, base_dir).headcount)


def run_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_audit(Tables(spark, base_dir).headcount)


def run_sample_tables(spark: SparkSession, base_dir: str, on_date=None, target_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    names = ["headcount", "timecards", "loyalty_txns", "loyalty_scans", "loyalty_identities"]
    target = target_dir or f"{job_dir(spark, 'sample_tables')}"
    return sample_tables(spark, {n: getattr(t, n) for n in names}, target, 10, on_date)


def run_timecard_latest_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each employee's latest punched date and codes, maintained by the checkpointed timecard stream."""
    from crewlens.streaming.timecards import latest_timecards_table, run_timecard_stream

    work = work_dir or job_dir(spark, "timecard_latest", fresh=True)
    run_timecard_stream(spark, f"{base_dir.rstrip('/')}/timecards.parquet", f"{work}/table", f"{work}/checkpoint")
    return latest_timecards_table(spark, f"{work}/table")


def weekly_category_counts(backfill: DataFrame) -> DataFrame:
    """Headcount per report week, cost centre and department category of the weekly reports."""
    return backfill.groupBy("report_date", "cost_center_id", "category").agg(
        F.count_distinct("employee_id").alias("employees"), F.count(F.lit(1)).alias("rows")
    )


def run_weekly_category_counts(spark: SparkSession, base_dir: str, run_date=None) -> DataFrame:
    t = Tables(spark, base_dir)
    return weekly_category_counts(weekly_headcount_backfill(t.headcount, t.timecards, t.fiscal_calendar, run_date))
