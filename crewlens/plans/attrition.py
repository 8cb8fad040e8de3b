"""Attrition jobs: the February cohort, its summaries and the attrition drivers.

The cohort joins the February pay-review workbook to HR outcomes.  Involuntary
exits are removed with a NULL-keeping inequality, because employees still in
the company have no termination category and must stay in.

The cohort is persisted by the runners that build several reports on it.
Driver analysis runs on one row per employee (``employee_features``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.bins import (
    AGE_BINS,
    BASE_PAY_BINS,
    HOURS_BINS,
    MARKET_RATIO_BINS,
    TENURE_BINS,
)
from crewlens.functions.columns import ratio_pct, yes_flag
from crewlens.operators import profiling, woe
from crewlens.plans.people import employee_features
from crewlens.sources.tables import Tables

COHORT_COLUMNS = [
    "employee_id", "grade", "management_board", "performance", "potential",
    "current_annualized_rate", "adjustment_diff", "received_adjustment",
    "final_eib_annualized_salary", "market_reference_annualized", "final_market_ratio",
    "terminated", "top_talent_2021", "hipo_hiper", "hot_skill", "hire_date",
    "termination_date", "termination_category",
]

# Performance levels of the pay review, in report order.
PERFORMANCE_LEVELS = (
    "Developing Contributor",
    "Exceptional Contributor",
    "Not Performing",
    "Successful Contributor",
)
# Potential levels of the February workbook, in report order.
POTENTIAL_LEVELS = ("High", "Low", "Medium", "Too Early to Rank")

# Pay groups compared in the driver analysis.
DRIVER_PAY_GROUPS = ("Bi-Weekly Hourly", "Weekly Hourly DC")


def attrition_cohort(prior: DataFrame, people: DataFrame) -> DataFrame:
    """February pay-review rows with HR outcomes, involuntary exits removed.

    Every matching HR row yields a row (rehires multiply); a row without a
    match keeps NULL outcomes.  Flags are 1 for exactly ``'Yes'``; the final
    market ratio is NULL when the market reference is 0 or missing.
    """
    rows = prior.where(F.col("employee_id").isNotNull())
    outcomes = people.select(
        F.col("id_win"),
        F.col("terminated").alias("_terminated"),
        "hire_date",
        "termination_date",
        "termination_category",
    )
    joined = rows.join(outcomes, rows.employee_id == outcomes.id_win, "left")
    kept = joined.where(~F.col("termination_category").eqNullSafe(F.lit("Involuntary")))
    return kept.select(
        "employee_id", "grade", "management_board", "performance", "potential",
        "current_annualized_rate", "adjustment_diff", F.col("received_adjustment").cast("int"),
        "final_eib_annualized_salary", "market_reference_annualized",
        ratio_pct("final_eib_annualized_salary", "market_reference_annualized").alias("final_market_ratio"),
        yes_flag("_terminated").alias("terminated"),
        yes_flag("top_talent_2021").alias("top_talent_2021"),
        yes_flag("hipo_hiper").alias("hipo_hiper"),
        yes_flag("hot_skill").alias("hot_skill"),
        "hire_date", "termination_date", "termination_category",
    )


def attrition_summary(cohort: DataFrame) -> DataFrame:
    """Per grade: headcount, mean rate, leavers, mean adjustment and mean market ratio."""
    return cohort.where(F.col("grade").isNotNull()).groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("current_annualized_rate").alias("mean_rate"),
        F.sum("terminated").cast("long").alias("leavers"),
        F.avg("adjustment_diff").alias("mean_adjustment"),
        F.avg("final_market_ratio").alias("mean_market_ratio"),
    )


def adjustment_outcome_counts(cohort: DataFrame) -> DataFrame:
    """Rows per (received adjustment, left) pair, all four pairs present."""
    known = cohort.where(F.col("received_adjustment").isin(0, 1))  # at most four groups are broadcast
    counts = known.groupBy("received_adjustment", "terminated").agg(F.count(F.lit(1)).alias("n"))
    spark = cohort.sparkSession
    grid = spark.createDataFrame([(a, t) for a in (0, 1) for t in (0, 1)], "received_adjustment int, terminated int")
    return grid.join(F.broadcast(counts), ["received_adjustment", "terminated"], "left").select(
        "received_adjustment", "terminated", F.coalesce("n", F.lit(0)).alias("n")
    )


def adjustment_by_grade(cohort: DataFrame) -> DataFrame:
    """Leavers against stayers among those who received an adjustment: headcount and mean percentage per grade."""
    rows = cohort.where((F.col("received_adjustment") == 1) & F.col("grade").isNotNull())
    return rows.groupBy("grade", "terminated").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("adjustment_diff") * 100).alias("mean_adjustment_pct"))


def by_level(cohort: DataFrame) -> DataFrame:
    """Each row once for its ``performance`` and once for its ``potential``, as ``dimension`` and ``level``."""
    levels = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("level"))
                       for name in ("performance", "potential")))
    return cohort.withColumn("_level", F.explode(levels)).select("_level.*", "*").where(F.col("level").isNotNull())


def adjustment_by_level(cohort: DataFrame) -> DataFrame:
    """Headcount and mean pay adjustment per performance level and per potential level."""
    return by_level(cohort).groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("adjustment_diff") * 100).alias("mean_adjustment_pct"))


def attrition_rate_by_group(cohort: DataFrame) -> DataFrame:
    """Attrition and talent-flag shares per performance level and per potential level."""
    long = cohort.select(
        F.explode(
            F.array(
                F.struct(F.lit("performance").alias("dimension"), F.col("performance").alias("level")),
                F.struct(F.lit("potential").alias("dimension"), F.col("potential").cast("string").alias("level")),
            )
        ).alias("_d"),
        "terminated", "top_talent_2021", "hipo_hiper", "hot_skill",
    ).select("_d.dimension", "_d.level", "terminated", "top_talent_2021", "hipo_hiper", "hot_skill")
    out = long.where(F.col("level").isNotNull()).groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("terminated").cast("long").alias("leavers"),
        F.avg("top_talent_2021").alias("top_talent_share"),
        F.avg("hipo_hiper").alias("hipo_share"),
        F.avg("hot_skill").alias("hot_skill_share"),
    )
    return out.select(
        "dimension", "level", "headcount", "leavers",
        (F.col("leavers") * F.lit(100.0) / F.col("headcount")).alias("attrition_pct"),
        "top_talent_share", "hipo_share", "hot_skill_share",
    )


def potential_performance_grid(cohort: DataFrame) -> DataFrame:
    """Mean leaver rate per potential (rows) and performance level (columns)."""
    rows = cohort.where(F.col("potential").isNotNull() & F.col("performance").isNotNull())
    grid = rows.groupBy(F.col("potential").cast("string").alias("potential")).pivot(
        "performance", list(PERFORMANCE_LEVELS)
    ).agg(F.avg("terminated"))
    return grid.select(
        "potential",
        *[F.col(f"`{level}`").alias(level.lower().replace(" ", "_")) for level in PERFORMANCE_LEVELS],
    )


def market_ratio_bands(cohort: DataFrame) -> DataFrame:
    """Headcount, leavers and mean adjustment per market-ratio band (NULL band included)."""
    return cohort.groupBy(MARKET_RATIO_BINS.label("final_market_ratio").alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("terminated").cast("long").alias("leavers"),
        F.avg("adjustment_diff").alias("mean_adjustment"),
    )


def adjustment_histogram(cohort: DataFrame, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of the February adjustment in percent."""
    return profiling.histogram(cohort, F.col("adjustment_diff") * F.lit(100.0), bins)


def age_tenure_bands(features: DataFrame) -> DataFrame:
    """Headcount and leavers per (age band, tenure band), NULL bands included."""
    return features.groupBy(
        AGE_BINS.label("age").alias("age_band"), TENURE_BINS.label("tenure").alias("tenure_band")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("terminated").cast("long").alias("leavers"))


def driver_levels(features: DataFrame) -> list[tuple[str, object]]:
    """The ten candidate drivers as (name, level column) on the fixed bins."""
    pay_group = F.when(F.col("pay_group").isin(*DRIVER_PAY_GROUPS), F.col("pay_group"))
    return [
        ("age", AGE_BINS.label("age")),
        ("tenure", TENURE_BINS.label("tenure")),
        ("total_base_pay_amount", BASE_PAY_BINS.label("total_base_pay_amount")),
        ("scheduled_weekly_hours", HOURS_BINS.label("scheduled_weekly_hours")),
        ("job_functions", F.col("job_functions")),
        ("time_type", F.col("time_type")),
        ("employee_type", F.col("employee_type")),
        ("gender", F.col("gender")),
        ("pay_group", pay_group),
        ("promoted", F.col("promoted").cast("string")),
    ]


def attrition_drivers(features: DataFrame) -> DataFrame:
    """WoE and IV of the ten candidate drivers, one pass over the employees."""
    long = woe.long_levels(features, driver_levels(features), "terminated")
    return woe.woe_table(long, "terminated").select(
        "feature", "level", "n", "events", "non_events", "woe", "iv_part", "feature_iv"
    )


def age_binning_table(features: DataFrame) -> DataFrame:
    """Binning table of age against leaving, with Missing and Totals rows."""
    return woe.binning_table(features, AGE_BINS.label("age"), "terminated")


NUMERIC_DRIVERS = (
    ("age", AGE_BINS),
    ("tenure", TENURE_BINS),
    ("total_base_pay_amount", BASE_PAY_BINS),
    ("scheduled_weekly_hours", HOURS_BINS),
)


def binning_quality(features: DataFrame) -> DataFrame:
    """IV, Gini and KS of the fixed bins of the four numeric drivers."""
    exploded = features.select(
        F.col("terminated"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("feature"), bins.label(name).alias("level"), bins.ordinal(name).alias("ordinal"))
                    for name, bins in NUMERIC_DRIVERS
                ]
            )
        ).alias("_p"),
    ).select("_p.feature", "_p.level", "_p.ordinal", "terminated")
    return woe.binning_quality(exploded.where(F.col("level").isNotNull()), "terminated")


CATEGORY_ATTRIBUTES = ("gender", "time_type", "employee_type", "pay_group", "job_functions", "promoted")


def category_effects(features: DataFrame) -> DataFrame:
    """Mean leaver rate per attribute and category against the overall rate.

    The overall rate rides along as one extra group of the same aggregation,
    then reaches every row through a window over the small grouped table.
    """
    long = features.select(
        "terminated",
        F.explode(
            F.array(
                F.struct(F.lit("").alias("attribute"), F.lit("").alias("category")),
                *[
                    F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("category"))
                    for a in CATEGORY_ATTRIBUTES
                ],
            )
        ).alias("_p"),
    ).select("_p.attribute", "_p.category", "terminated")
    grouped = long.where(F.col("category").isNotNull()).groupBy("attribute", "category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("terminated").alias("mean_target")
    )
    overall = F.max(F.when(F.col("attribute") == F.lit(""), F.col("mean_target"))).over(Window.partitionBy())
    out = grouped.withColumn("effect", F.col("mean_target") - overall).where(F.col("attribute") != F.lit(""))
    return out.select("attribute", "category", "n", "mean_target", "effect", F.signum("effect").cast("int").alias("sign"))


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def load_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attrition_cohort(t.pay_review_prior, t.people)


def run_attrition_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_cohort(spark, base_dir).persist()


def run_attrition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_summary(load_cohort(spark, base_dir))


def run_adjustment_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjustment_outcome_counts(load_cohort(spark, base_dir))


def run_adjustment_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjustment_by_grade(load_cohort(spark, base_dir))


def run_adjustment_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjustment_by_level(load_cohort(spark, base_dir))


def run_attrition_rate_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_rate_by_group(load_cohort(spark, base_dir))


def run_potential_performance_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return potential_performance_grid(load_cohort(spark, base_dir))


def run_market_ratio_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_ratio_bands(load_cohort(spark, base_dir))


def run_adjustment_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjustment_histogram(load_cohort(spark, base_dir))


def run_age_tenure_bands(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return age_tenure_bands(employee_features(Tables(spark, base_dir).people, as_of))


def run_attrition_drivers(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return attrition_drivers(employee_features(Tables(spark, base_dir).people, as_of))


def run_age_binning_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return age_binning_table(employee_features(Tables(spark, base_dir).people, as_of))


def run_binning_quality(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return binning_quality(employee_features(Tables(spark, base_dir).people, as_of))


def run_category_effects(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return category_effects(employee_features(Tables(spark, base_dir).people, as_of))


OPTIMAL_NUMERIC = ("age", "tenure", "total_base_pay_amount", "scheduled_weekly_hours")
OPTIMAL_CATEGORICAL = ("job_functions", "time_type", "employee_type", "gender", "pay_group", "promoted")


def attrition_optimal_bins(features: DataFrame, **options) -> DataFrame:
    """Supervised optimal bins of the four numeric and six categorical drivers against leaving."""
    from crewlens.operators.optimal_binning import optimal_bins

    rows = features.withColumn("promoted", F.col("promoted").cast("string"))
    return optimal_bins(rows, "terminated", OPTIMAL_NUMERIC, OPTIMAL_CATEGORICAL, **options)


def run_attrition_optimal_bins(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return attrition_optimal_bins(employee_features(Tables(spark, base_dir).people, as_of))
