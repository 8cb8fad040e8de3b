"""Weekly talent metrics per workforce segment, built as a chain after the weekly load.

Segments follow the business structure: distribution centres (``dc``),
stores (``retail``) and store-support and management staff (``sdm``: store
support colleagues and every level-3 unit other than distribution centre and
retail).  Each segment's table is written in turn (dc, retail, sdm) and the
``all`` table is built from the three stored segment tables, so the chain's
last step depends on the first three.

Metrics per segment and report week, over active employees of the latest
load of each week (reloads and corrections resolved): headcount, staff on
leave, part-time share, new hires (hired within 90 days of the report date),
joiners and leavers against the segment's previous report week, and mean
tenure in years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.plans.headcount import headcount_latest_load
from crewlens.session import job_dir
from crewlens.sources import writers
from crewlens.sources.tables import Tables

SEGMENTS = ("dc", "retail", "sdm")
NEW_HIRE_DAYS = 90

METRIC_COLUMNS = [
    "segment", "report_date", "headcount", "on_leave", "part_time_share", "new_hires",
    "joiners", "leavers", "mean_tenure_years",
]


def segment_of() -> Column:
    level = F.lower(F.trim(F.col("cch_level_03")))
    return (
        F.when(F.col("store_support_colleague").eqNullSafe(F.lit("Yes")), F.lit("sdm"))
        .when(level == F.lit("distribution center"), F.lit("dc"))
        .when(level == F.lit("retail"), F.lit("retail"))
        .otherwise(F.lit("sdm"))
    )


def weekly_presence(headcount: DataFrame) -> DataFrame:
    """One row per (segment, report date, employee) of active staff in the latest load."""
    rows = headcount_latest_load(headcount).where(F.lower(F.trim("active_status")) == F.lit("yes"))
    return rows.select(
        segment_of().alias("segment"),
        F.col("report_effective_date").alias("report_date"),
        "employee_id",
        "hire_date",
        F.lower(F.trim("on_leave")).alias("_leave"),
        F.lower(F.trim("time_type")).alias("_time"),
    ).groupBy("segment", "report_date", "employee_id").agg(
        F.max("hire_date").alias("hire_date"),
        F.max(F.col("_leave") == F.lit("yes")).alias("on_leave"),
        F.max(F.col("_time") == F.lit("part time")).alias("part_time"),
    )


def segment_metrics(presence: DataFrame, segment: str) -> DataFrame:
    """Metrics of one segment, or of ``all`` of them together, for every report week."""
    if segment == "all":
        # an employee who changes segment neither joins nor leaves the company
        rows = presence.groupBy("report_date", "employee_id").agg(
            F.max("hire_date").alias("hire_date"), F.max("on_leave").alias("on_leave"), F.max("part_time").alias("part_time"))
    else:
        rows = presence.where(F.col("segment") == F.lit(segment))
    # the previous report week of each week; one row per report date, so the
    # ordered window runs over the short list of weeks, not over employee rows
    weeks = rows.select("report_date").distinct()
    prev = weeks.select("report_date", F.lag("report_date").over(Window.orderBy("report_date")).alias("prev_date"))
    now = rows.join(F.broadcast(prev), "report_date")
    before = rows.select(F.col("report_date").alias("prev_date"), F.col("employee_id").alias("_emp"))
    joiners = now.join(before, (now.prev_date == before.prev_date) & (now.employee_id == before._emp), "left_anti").where(
        F.col("prev_date").isNotNull()
    ).groupBy("report_date").agg(F.count(F.lit(1)).alias("joiners"))
    after = rows.select(F.col("report_date").alias("_date"), F.col("employee_id").alias("_emp"))
    leavers = rows.join(F.broadcast(prev.withColumnRenamed("report_date", "_next")),
                        F.col("report_date") == F.col("prev_date")).join(
        after, (F.col("_next") == F.col("_date")) & (F.col("employee_id") == F.col("_emp")), "left_anti"
    ).groupBy(F.col("_next").alias("report_date")).agg(F.count(F.lit(1)).alias("leavers"))
    days = F.datediff(F.col("report_date"), F.col("hire_date"))
    base = rows.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if("on_leave").alias("on_leave"),
        F.avg(F.col("part_time").cast("double")).alias("part_time_share"),
        F.count_if((days >= 0) & (days <= NEW_HIRE_DAYS)).alias("new_hires"),
        F.avg(days / F.lit(365.25)).alias("mean_tenure_years"),
    )
    out = base.join(prev, "report_date", "left").join(joiners, "report_date", "left").join(leavers, "report_date", "left")
    has_prev = F.col("prev_date").isNotNull()
    return out.select(
        F.lit(segment).alias("segment"), "report_date", "headcount", "on_leave", "part_time_share", "new_hires",
        F.when(has_prev, F.coalesce("joiners", F.lit(0))).alias("joiners"),
        F.when(has_prev, F.coalesce("leavers", F.lit(0))).alias("leavers"),
        "mean_tenure_years",
    )


def talent_metrics_chain(spark: SparkSession, headcount: DataFrame, target_dir: str) -> DataFrame:
    """Write dc, retail and sdm metrics in turn, then ``all``; return the four tables."""
    presence = weekly_presence(headcount).persist()
    paths = {}
    for segment in SEGMENTS:
        paths[segment] = f"{target_dir}/{segment}"
        writers.overwrite_table(segment_metrics(presence, segment), paths[segment])
    writers.overwrite_table(segment_metrics(presence, "all"), f"{target_dir}/all")
    presence.unpersist()
    tables = [spark.read.parquet(f"{target_dir}/{name}").select(*METRIC_COLUMNS) for name in (*SEGMENTS, "all")]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def run_talent_metrics(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    target = target_dir or job_dir(spark, "talent_metrics")
    return talent_metrics_chain(spark, Tables(spark, base_dir).headcount, target)
