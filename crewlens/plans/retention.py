"""How long staff stay, which way each driver of leaving points, and whether the model's inputs have shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.bins import MARKET_RATIO_BINS
from crewlens.functions.columns import annualize, ratio_pct
from crewlens.plans.attrition import NUMERIC_DRIVERS, load_cohort
from crewlens.plans.models import GROUPS, june_encoded, one_hot_cohort
from crewlens.plans.people import dedupe_people, employee_features
from crewlens.sources.tables import Tables

STUDY_DATE = "2025-02-22"  # the end of the observed period


def tenure_survival(people: DataFrame, as_of: str = STUDY_DATE) -> DataFrame:
    """Kaplan-Meier curve of employment per organisation subtype, in months of service.

    People still employed count as at risk up to ``as_of``.  Involuntary exits
    and leavers without a date tell nothing about staying and are left out.
    The windows run over one row per month of service, not over people.
    """
    left = F.coalesce(F.col("terminated") == "Yes", F.lit(False))
    end = F.when(left, F.col("termination_date")).otherwise(F.lit(as_of).cast("date"))
    months = (F.year(end) - F.year("hire_date")) * 12 + F.month(end) - F.month("hire_date")
    org = "supervisory_org_subtype"
    counts = (
        dedupe_people(people)
        .where(F.col(org).isNotNull() & ~F.col("termination_category").eqNullSafe(F.lit("Involuntary")))
        .select(org, months.cast("int").alias("months"), left.alias("left"))
        .where("months >= 0")
        .groupBy(org, "months").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("leavers"))
    )
    longest_first = Window.partitionBy(org).orderBy(F.desc("months"))
    upwards = Window.partitionBy(org).orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("at_risk", F.sum("n").over(longest_first))
        .where("leavers > 0")
        .select(org, "months", "at_risk", "leavers",
                F.product(F.lit(1.0) - F.col("leavers") / F.col("at_risk")).over(upwards).alias("survival"))
    )


def market_reference_check(prior: DataFrame) -> DataFrame:
    """Per grade, the workbook's annual market reference against one derived from the raw reference.

    Counts the rows whose market-ratio band would change with the derived one.
    """
    given, derived = F.col("market_reference_annualized"), annualize("market_reference", "grade")
    band = lambda reference: MARKET_RATIO_BINS.label(ratio_pct("final_eib_annualized_salary", reference))
    rows = prior.where(F.col("employee_id").isNotNull() & F.col("grade").isNotNull())
    return rows.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(given).alias("mean_given"),
        F.avg(derived).alias("mean_derived"),
        F.count_if(~band(given).eqNullSafe(band(derived))).alias("n_band_changed"),
    )


def trend_name(rises: Column, falls: Column, up_then_down: Column, down_then_up: Column) -> Column:
    return (
        F.when(~rises & ~falls, F.lit("flat")).when(~falls, F.lit("ascending")).when(~rises, F.lit("descending"))
        .when(up_then_down, F.lit("peak")).when(down_then_up, F.lit("valley")).otherwise(F.lit("mixed"))
    )


def bin_trends(bins: DataFrame) -> DataFrame:
    """Direction of the event rate over the ordered bins of each feature.

    ``bins`` has ``feature``, ``ordinal``, ``n`` and ``events``, one row per
    bin.  Rates are compared by cross-multiplying whole numbers, so equal
    rates never look like a step.
    """
    order = Window.partitionBy("feature").orderBy("ordinal")
    before_n, before_events = F.lag("n").over(order), F.lag("events").over(order)
    exact = "decimal(38,0)"
    now, then = F.col("events").cast(exact) * before_n, before_events.cast(exact) * F.col("n")
    steps = bins.withColumn("_step", F.when(now > then, 1).when(now < then, -1))
    at = lambda way, pick: pick(F.when(F.col("_step") == way, F.col("ordinal")))
    spans = steps.groupBy("feature").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_bins"),
        at(1, F.min).alias("_up0"), at(1, F.max).alias("_up1"),
        at(-1, F.min).alias("_down0"), at(-1, F.max).alias("_down1"),
    )
    name = trend_name(F.col("_up0").isNotNull(), F.col("_down0").isNotNull(),
                      F.col("_up1") < F.col("_down0"), F.col("_down1") < F.col("_up0"))
    return spans.select("feature", "n", "n_bins", name.alias("trend"))


def driver_trends(features: DataFrame) -> DataFrame:
    """Which way leaving moves with age, tenure, base pay and weekly hours.

    ``leaver_higher`` is the chance that a leaver's value exceeds a stayer's,
    ties counting one half.  It comes from counts per distinct value.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"), bins.ordinal(name).alias("ordinal"))
        for name, bins in NUMERIC_DRIVERS
    ])
    values = (
        features.select("terminated", F.inline(pairs)).where(F.col("ordinal").isNotNull())
        .groupBy("feature", "ordinal", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("terminated").cast("long").alias("events"))
    )
    trends = bin_trends(values.groupBy("feature", "ordinal").agg(F.sum("n").alias("n"), F.sum("events").alias("events")))

    # Stayers below a value: those of lower bins, plus those below it in its own bin.
    stayers = F.col("n") - F.col("events")
    in_bin = Window.partitionBy("feature", "ordinal").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("_below", F.coalesce(F.sum(stayers).over(in_bin), F.lit(0)))
    per_bin = ranked.groupBy("feature", "ordinal").agg(
        F.sum("events").alias("events"), F.sum(stayers).alias("stayers"),
        F.sum(F.col("events") * (F.col("_below") + stayers / 2.0)).alias("wins"))
    lower_bins = Window.partitionBy("feature").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    per_feature = per_bin.withColumn("_lower", F.coalesce(F.sum("stayers").over(lower_bins), F.lit(0))).groupBy("feature").agg(
        F.sum(F.col("wins") + F.col("events") * F.col("_lower")).alias("wins"),
        (F.sum("events").cast("double") * F.sum("stayers")).alias("pairs"))
    share = F.when(F.col("pairs") > 0, F.col("wins") / F.col("pairs"))
    return trends.join(per_feature, "feature").select("feature", "n", "n_bins", "trend", share.alias("leaver_higher"))


MISSING = "Missing"


def _level_counts(rows: DataFrame, columns: dict[str, str], name: str) -> DataFrame:
    """Rows per feature and known level; every other value counts as missing."""
    levels = {g.name: g.levels for g in GROUPS}
    pairs = F.array(*[
        F.struct(F.lit(feature).alias("feature"),
                 F.when(F.col(column).isin(*levels[feature]), F.col(column)).otherwise(F.lit(MISSING)).alias("level"))
        for feature, column in columns.items()
    ])
    return rows.select(F.inline(pairs)).groupBy("feature", "level").agg(F.count(F.lit(1)).alias(name))


def cohort_drift(cohort: DataFrame, current: DataFrame) -> DataFrame:
    """Population stability index of the model's inputs, June against February.

    All levels appear, with 0 where a cohort has no such row.  Levels that one
    cohort lacks have no finite index part and are left out of the sum.
    """
    names = [g.name for g in GROUPS]
    february = _level_counts(one_hot_cohort(cohort), {n: n for n in names}, "n_february")
    june_columns = {n: n for n in names} | {"potential": "potential_level"}
    june = _level_counts(june_encoded(current), june_columns, "n_june")
    grid = cohort.sparkSession.createDataFrame(
        [(g.name, level) for g in GROUPS for level in (*g.levels, MISSING)], "feature string, level string")
    counts = grid.join(february, ["feature", "level"], "left").join(june, ["feature", "level"], "left").fillna(0)
    whole = Window.partitionBy("feature")
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(whole))  # NULL for an empty cohort
    part = F.when((F.col("n_february") > 0) & (F.col("n_june") > 0),
                  (F.col("_june") - F.col("_february")) * F.log(F.col("_june") / F.col("_february")))
    parts = counts.withColumns({"_february": share("n_february"), "_june": share("n_june")}).withColumn("psi_part", part)
    return parts.select("feature", "level", "n_february", "n_june", "psi_part",
                        F.coalesce(F.sum("psi_part").over(whole), F.lit(0.0)).alias("feature_psi"))


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_tenure_survival(spark: SparkSession, base_dir: str, as_of: str = STUDY_DATE) -> DataFrame:
    return tenure_survival(Tables(spark, base_dir).people, as_of)


def run_market_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_reference_check(Tables(spark, base_dir).pay_review_prior)


def run_driver_trends(spark: SparkSession, base_dir: str, as_of: str = STUDY_DATE) -> DataFrame:
    return driver_trends(employee_features(Tables(spark, base_dir).people, as_of))


def run_cohort_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_drift(load_cohort(spark, base_dir), Tables(spark, base_dir).pay_review_current)
