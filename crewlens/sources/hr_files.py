"""Raw HR inputs with their display-name headers, loaded into the tables the jobs use.

* the HR master export (CSV) becomes ``people``,
* the February pay-review workbook becomes ``pay_review_prior``,
* the June pay-review workbook becomes ``pay_review_current``.

Each mapping below lists the header text of the source file, the column name
used by the jobs and its type.  Values are cast one by one; a value that does
not parse becomes NULL instead of failing the load (see
``operators.frames.coerce_types`` for failure counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewlens.sources.exports import whole_number
from crewlens.sources.quoted_csv import QuotedCsv
from crewlens.sources.workbooks import scan_xlsx

# HR master export: header text -> (column, type).
PEOPLE_COLUMNS = {
    "ID - Win": ("id_win", "bigint"),
    "Hire Date": ("hire_date", "date"),
    "Original Hire Date": ("original_hire_date", "date"),
    "Date of Birth": ("date_of_birth", "date"),
    "Termination Date": ("termination_date", "date"),
    "Effective Date for Current Position": ("effective_date_current_position", "date"),
    "Benefits Service Date": ("benefits_service_date", "date"),
    "Compensation Most Recent Change Date": ("comp_most_recent_change_date", "date"),
    "First Day of Leave": ("first_day_of_leave", "date"),
    "Full Time Date/Company Serv Date": ("company_service_date", "date"),
    "Job Profile Start Date": ("job_profile_start_date", "date"),
    "Total Base Pay - Amount": ("total_base_pay_amount", "double"),
    "Scheduled Weekly Hours": ("scheduled_weekly_hours", "double"),
    "Time in Position": ("time_in_position", "double"),
    "Yrs of Service as of Dec 31st": ("yrs_of_service_dec31", "double"),
    "Terminated": ("terminated", "string"),
    "Termination Category": ("termination_category", "string"),
    "Gender": ("gender", "string"),
    "Time Type": ("time_type", "string"),
    "Employee Type": ("employee_type", "string"),
    "Pay Group": ("pay_group", "string"),
    "Meal Flag": ("meal_flag", "string"),
    "On Leave": ("on_leave", "string"),
    "INTCF - 032 - Supervisory Org Subtype": ("supervisory_org_subtype", "string"),
    "Job Functions": ("job_functions", "string"),
    "Compensation Plan": ("compensation_plan", "string"),
}

# February pay-review workbook: header text -> (column, type).
PRIOR_COLUMNS = {
    "Employee ID": ("employee_id", "bigint"),
    "Grade": ("grade", "string"),
    "Management Board": ("management_board", "string"),
    "Performance": ("performance", "string"),
    "Potential": ("potential", "string"),
    "2021 Top Talent": ("top_talent_2021", "string"),
    "HIPO + HIPER": ("hipo_hiper", "string"),
    "Hot Skill": ("hot_skill", "string"),
    "Current Salary": ("current_salary", "double"),
    "Current Annualized Rate": ("current_annualized_rate", "double"),
    "Market Reference": ("market_reference", "double"),
    "Market reference annualized": ("market_reference_annualized", "double"),
    "Final EIB Adjustment": ("final_eib_adjustment", "double"),
    "Final EIB Annualized Salary": ("final_eib_annualized_salary", "double"),
    "Final Internal Ratio": ("final_internal_ratio", "double"),
    "Recommended Salary/Wage": ("recommended_salary_wage", "double"),
    "Recommended Adjustment": ("recommended_adjustment", "double"),
    "Adjustment_Diff": ("adjustment_diff", "double"),
    "Received Adjustment?": ("received_adjustment", "int"),
}

# June pay-review workbook: header text -> (column, type).
CURRENT_COLUMNS = {
    "Employee ID": ("employee_id", "bigint"),
    "Management Board": ("management_board", "string"),
    "Performance": ("performance", "string"),
    "Potential": ("potential", "int"),
    "Market Ratio": ("market_ratio", "double"),
    "Total % of adjustment": ("total_pct_adjustment", "double"),
    "Current Annualized Rate": ("current_annualized_rate", "double"),
    "Scenario 1": ("scenario_1", "double"),
    "Scenario 2": ("scenario_2", "double"),
    "Scenario 3": ("scenario_3", "double"),
    "Cost - July 29 Calc": ("cost_july_29_calc", "double"),
    "Cost Centre Hierarchy Top Lev 06": ("cost_centre_top_lev_06", "string"),
}

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")


def _typed(c: F.Column, kind: str) -> F.Column:
    text = F.trim(c)
    if kind == "date":
        return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
    if kind in ("bigint", "int"):
        return whole_number(text, kind)
    if kind == "double":
        return text.try_cast("double")
    return F.when(c != F.lit(""), c)


def read_people_fields(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``path`` and the text of every ``people`` column, matched by the header of its own file.

    Files may hold the columns in any order; a column that a file lacks is NULL there.
    """
    table = QuotedCsv(spark, paths)
    header = F.transform("header", lambda name: F.trim(F.replace(name, F.lit("\ufeff"), F.lit(""))))
    # One small row per file: where it keeps each column, -1 if nowhere.
    places = F.broadcast(table.files().select("path", header.alias("_h")).select("path", *[
        (F.array_position("_h", title) - 1).cast("int").alias(f"_{name}") for title, (name, _) in PEOPLE_COLUMNS.items()]))
    rows = table.records().join(places, "path")
    text = lambda name: F.get("fields", F.col(f"_{name}"))
    return rows.select("path", *[F.when(text(name) != "", text(name)).alias(name) for name, _ in PEOPLE_COLUMNS.values()])


def unreadable_values(fields: DataFrame) -> DataFrame:
    """Values per file and column that are filled in but cannot be read as the column's type (such as ``N/A``)."""
    typed = [(name, kind) for name, kind in PEOPLE_COLUMNS.values() if kind != "string"]
    counts = fields.groupBy("path").agg(*[
        F.count_if(F.col(name).isNotNull() & _typed(F.col(name), kind).isNull()).alias(name) for name, kind in typed])
    return counts.unpivot("path", [name for name, _ in typed], "column_name", "n_unreadable")


def load_people_exports(spark: SparkSession, paths: str | list[str], report_dir: str | None = None) -> DataFrame:
    """HR master exports as one ``people`` table, one row per record.

    Empty fields and unreadable dates and numbers give NULL; other text stays
    as it is.  With ``report_dir`` the number of unreadable values per file and
    column is written there.
    """
    fields = read_people_fields(spark, paths)
    if report_dir is not None:
        unreadable_values(fields).write.mode("overwrite").parquet(report_dir)
    return fields.select(*[_typed(F.col(name), kind).alias(name) for name, kind in PEOPLE_COLUMNS.values()])


def _workbook(spark: SparkSession, pattern: str, mapping: dict) -> DataFrame:
    schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in mapping.values()])
    headers = {name: header for header, (name, _) in mapping.items()}
    cells = scan_xlsx(spark, pattern, schema, headers)
    return cells.select(*[_typed(F.col(name), kind).alias(name) for name, kind in mapping.values()])


def load_pay_review_prior(spark: SparkSession, pattern: str) -> DataFrame:
    """February pay-review workbook(s) as the ``pay_review_prior`` table."""
    return _workbook(spark, pattern, PRIOR_COLUMNS)


def load_pay_review_current(spark: SparkSession, pattern: str) -> DataFrame:
    """June pay-review workbook(s) as the ``pay_review_current`` table."""
    return _workbook(spark, pattern, CURRENT_COLUMNS)
