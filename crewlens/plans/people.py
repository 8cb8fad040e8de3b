"""HR master jobs: de-duplication, employee features and data-quality reports.

The HR export repeats an employee for rehires and for plain copies.  Every
report here that speaks of "employees" first keeps one row per ``id_win``: the
most recent employment (greatest hire date), ties broken by the whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.columns import later_than, normalize_text, years_between, yes_flag
from crewlens.operators import profiling
from crewlens.operators.dedupe import duplicate_keys, first_per_key, greatest_date_first
from crewlens.sources.tables import Tables

FEATURE_COLUMNS = [
    "id_win", "age", "tenure", "promoted", "terminated", "termination_date",
    "termination_category", "gender", "time_type", "employee_type", "pay_group",
    "job_functions", "total_base_pay_amount", "scheduled_weekly_hours",
]

# Categorical columns inspected before choosing driver levels.
CATEGORICAL_COLUMNS = [
    "meal_flag", "on_leave", "supervisory_org_subtype", "compensation_plan", "pay_group",
    "gender", "time_type", "employee_type", "terminated", "termination_category",
]

# Related HR dates whose day gaps show which date columns can be trusted.
DATE_GAP_PAIRS = [
    ("benefits_service_date", "original_hire_date"),
    ("comp_most_recent_change_date", "termination_date"),
    ("first_day_of_leave", "termination_date"),
    ("job_profile_start_date", "original_hire_date"),
]


def _as_of(as_of):
    return F.lit(as_of).cast("date") if as_of is not None else F.current_date()


def dedupe_people(people: DataFrame) -> DataFrame:
    """One row per ``id_win``: greatest hire date (NULL lowest), then the least whole row."""
    return first_per_key(people, ["id_win"], [greatest_date_first("hire_date")])


def duplicate_people(people: DataFrame) -> DataFrame:
    """Ids with more than one row: rows, distinct rows and distinct hire dates."""
    return duplicate_keys(
        people, ["id_win"], [F.count_distinct("hire_date").alias("n_hire_dates")]
    ).select("id_win", "n_rows", "n_distinct", "n_hire_dates")


def tenure_years(as_of=None):
    """Whole years from hire date to termination date, or to ``as_of`` while employed."""
    ref = F.coalesce(F.col("termination_date"), _as_of(as_of))
    return years_between("hire_date", ref)


def employee_features(people: DataFrame, as_of=None) -> DataFrame:
    """One row per employee with age, tenure, promotion flag and leaver flag.

    Age and tenure count whole months to the termination date (or ``as_of``),
    divided by 12 and rounded half to even.  Rows are reduced to one per
    ``id_win`` after deriving the features: greatest hire date first, then the
    least output row.
    """
    ref = F.coalesce(F.col("termination_date"), _as_of(as_of))
    features = people.select(
        "id_win",
        "hire_date",
        years_between("date_of_birth", ref).alias("age"),
        years_between("hire_date", ref).alias("tenure"),
        later_than("effective_date_current_position", "original_hire_date").alias("promoted"),
        yes_flag("terminated").alias("terminated"),
        "termination_date",
        "termination_category",
        "gender",
        "time_type",
        "employee_type",
        "pay_group",
        normalize_text("job_functions").alias("job_functions"),
        "total_base_pay_amount",
        "scheduled_weekly_hours",
    )
    picked = first_per_key(features, ["id_win"], [greatest_date_first("hire_date")], FEATURE_COLUMNS)
    return picked.select(*FEATURE_COLUMNS)


def date_gap_summary(people: DataFrame) -> DataFrame:
    return profiling.gap_summary(dedupe_people(people), DATE_GAP_PAIRS)


def mismatch_summary(people: DataFrame) -> DataFrame:
    """How often the company service date differs from the original hire date."""
    rows = dedupe_people(people).where(F.col("company_service_date").isNotNull())
    differs = ~F.col("company_service_date").eqNullSafe(F.col("original_hire_date"))
    out = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(differs).alias("n_different"))
    return out.select(
        "n",
        "n_different",
        (F.col("n") - F.col("n_different")).alias("n_same"),
        (F.col("n_different") > F.col("n") - F.col("n_different")).alias("mostly_different"),
    )


def tenure_agreement(people: DataFrame, as_of=None) -> DataFrame:
    """Share of employees whose derived tenure equals the export's two tenure columns."""
    rows = dedupe_people(people).withColumn("_tenure", tenure_years(as_of))
    out = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("time_in_position") == F.col("_tenure")).alias("_tip"),
        F.count_if(F.col("yrs_of_service_dec31") == F.col("_tenure")).alias("_yos"),
    )
    return out.select(
        "n_rows",
        F.when(F.col("n_rows") > 0, F.col("_tip") * F.lit(100.0) / F.col("n_rows")).alias("pct_time_in_position"),
        F.when(F.col("n_rows") > 0, F.col("_yos") * F.lit(100.0) / F.col("n_rows")).alias("pct_yrs_of_service"),
    )


def termination_value_counts(people: DataFrame) -> DataFrame:
    return profiling.value_counts(dedupe_people(people), "termination_category")


def unique_values(people: DataFrame) -> DataFrame:
    return profiling.unique_values(dedupe_people(people), CATEGORICAL_COLUMNS)


def job_function_counts(people: DataFrame) -> DataFrame:
    """Rows per normalised job-function text and how many raw spellings fold into it."""
    rows = people.where(F.col("job_functions").isNotNull())
    return rows.groupBy(normalize_text("job_functions").alias("normalized")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("job_functions").alias("n_spellings")
    )


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_employee_features(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return employee_features(Tables(spark, base_dir).people, as_of)


def run_dedupe_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_people(Tables(spark, base_dir).people)


def run_duplicate_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_people(Tables(spark, base_dir).people)


def run_profile_people(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_columns(Tables(spark, base_dir).people)


def run_missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_rates(Tables(spark, base_dir).pay_review_prior)


def run_date_gap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_gap_summary(Tables(spark, base_dir).people)


def run_mismatch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mismatch_summary(Tables(spark, base_dir).people)


def run_tenure_agreement(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return tenure_agreement(Tables(spark, base_dir).people, as_of)


def run_termination_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return termination_value_counts(Tables(spark, base_dir).people)


def run_unique_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_values(Tables(spark, base_dir).people)


def run_job_function_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return job_function_counts(Tables(spark, base_dir).people)


def run_approx_profile_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.approx_profile(Tables(spark, base_dir).headcount)


def run_pay_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of annualized pay per board.

    ``percentile_approx`` keeps a bounded sketch per board (rank error at most
    1 / ``accuracy`` of the rows), so a board with most of the rows costs no
    more memory than a small one.
    """
    prior = Tables(spark, base_dir).pay_review_prior
    rows = prior.where(F.col("management_board").isNotNull())
    rate = F.col("current_annualized_rate")
    out = rows.groupBy("management_board").agg(
        F.count(rate).alias("n"),
        F.percentile_approx(rate, [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "management_board", "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )
