"""Run one job over a folder of source tables and write its result.

    spark-submit --py-files crewlens.zip crewlens/__main__.py weekly_headcount \\
        --tables s3://bucket/hr/tables --out s3://bucket/hr/reports/weekly --format parquet

or, with a local session, ``python -m crewlens weekly_headcount --master 'local[*]' ...``.
``python -m crewlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from crewlens.plans import (
    attrition,
    award_audit,
    compensation,
    headcount,
    history,
    labour,
    loyalty,
    models,
    pay_equity,
    people,
    retention,
    talent,
)

JOBS = {
    "weekly_headcount": headcount.run_weekly_headcount,
    "weekly_headcount_backfill": headcount.run_weekly_headcount_backfill,
    "weekly_category_counts": headcount.run_weekly_category_counts,
    "reporting_period": headcount.run_reporting_period,
    "latest_timecard_category": headcount.run_latest_timecard_category,
    "headcount_latest_load": headcount.run_headcount_latest_load,
    "load_audit": headcount.run_load_audit,
    "timecard_latest_stream": headcount.run_timecard_latest_stream,
    "talent_metrics": talent.run_talent_metrics,
    "loyalty_awards": loyalty.run_loyalty_awards,
    "loyalty_awards_refresh": loyalty.run_loyalty_awards_refresh,
    "staff_card_matches": loyalty.run_staff_card_matches,
    "unmatched_staff_cards": loyalty.run_unmatched_staff_cards,
    "duplicate_card_numbers": loyalty.run_duplicate_card_numbers,
    "duplicate_transactions": loyalty.run_duplicate_transactions,
    "late_loyalty_rows": loyalty.run_late_loyalty_rows,
    "scan_code_counts": loyalty.run_scan_code_counts,
    "award_points_by_day": loyalty.run_award_points_by_day,
    "employee_features": people.run_employee_features,
    "dedupe_people": people.run_dedupe_people,
    "duplicate_people": people.run_duplicate_people,
    "profile_people": people.run_profile_people,
    "missing_rates": people.run_missing_rates,
    "date_gap_summary": people.run_date_gap_summary,
    "mismatch_summary": people.run_mismatch_summary,
    "tenure_agreement": people.run_tenure_agreement,
    "termination_value_counts": people.run_termination_value_counts,
    "unique_values": people.run_unique_values,
    "job_function_counts": people.run_job_function_counts,
    "approx_profile_headcount": people.run_approx_profile_headcount,
    "pay_quantiles_approx": people.run_pay_quantiles_approx,
    "attrition_cohort": attrition.run_attrition_cohort,
    "attrition_summary": attrition.run_attrition_summary,
    "adjustment_outcome_counts": attrition.run_adjustment_outcome_counts,
    "attrition_rate_by_group": attrition.run_attrition_rate_by_group,
    "potential_performance_grid": attrition.run_potential_performance_grid,
    "market_ratio_bands": attrition.run_market_ratio_bands,
    "adjustment_histogram": attrition.run_adjustment_histogram,
    "age_tenure_bands": attrition.run_age_tenure_bands,
    "attrition_drivers": attrition.run_attrition_drivers,
    "age_binning_table": attrition.run_age_binning_table,
    "binning_quality": attrition.run_binning_quality,
    "category_effects": attrition.run_category_effects,
    "attrition_optimal_bins": attrition.run_attrition_optimal_bins,
    "one_hot_cohort": models.run_one_hot_cohort,
    "split_rows": models.run_split_rows,
    "sample_per_class": models.run_sample_per_class,
    "attrition_coefficients": models.run_attrition_coefficients,
    "attrition_confusion": models.run_attrition_confusion,
    "coefficient_extremes": models.run_coefficient_extremes,
    "attrition_risk_model": models.run_attrition_risk_model,
    "attrition_model_validation": models.run_attrition_model_validation,
    "score_later_cohort": models.run_score_later_cohort,
    "woe_model": models.run_woe_model,
    "attach_rank": compensation.run_attach_rank,
    "board_profile": compensation.run_board_profile,
    "profile_change": compensation.run_profile_change,
    "scenario_bands": compensation.run_scenario_bands,
    "adjustment_bands": compensation.run_adjustment_bands,
    "scenario_means": compensation.run_scenario_means,
    "compare_ranks": compensation.run_compare_ranks,
    "adjustment_by_rank": compensation.run_adjustment_by_rank,
    "rank_backtest": compensation.run_rank_backtest,
    "unit_outcomes": compensation.run_unit_outcomes,
    "active_risk": compensation.run_active_risk,
    "pay_quintiles": compensation.run_pay_quintiles,
    "pay_rank_summary": compensation.run_pay_rank_summary,
    "assignment_history": history.run_assignment_history,
    "headcount_corrections": history.run_headcount_corrections,
    "source_conflicts": history.run_source_conflicts,
    "labour_hours": labour.run_labour_hours,
    "hours_against_schedule": labour.run_hours_against_schedule,
    "tenure_survival": retention.run_tenure_survival,
    "market_reference_check": retention.run_market_reference_check,
    "driver_trends": retention.run_driver_trends,
    "cohort_drift": retention.run_cohort_drift,
    "award_eligibility": award_audit.run_award_eligibility,
    "card_corrections": award_audit.run_card_corrections,
    "loyalty_groups": award_audit.run_loyalty_groups,
    "pay_gap": pay_equity.run_pay_gap,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crewlens", description="Run a crewlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet for every source table")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    from crewlens.session import build_session

    if args.master:
        spark = build_session(args.master, f"crewlens-{args.job}")
    else:
        spark = build_session_from_submit()
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(args.out)
    return 0


def build_session_from_submit():
    """The session of a ``spark-submit`` run, with the library defaults added."""
    from pyspark.sql import SparkSession

    from crewlens.session import DEFAULT_CONF

    builder = SparkSession.builder.appName("crewlens")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
