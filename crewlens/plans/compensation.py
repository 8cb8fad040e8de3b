"""Risk-rank and pay reports over the February and June pay-review cohorts.

Each cohort is scored (``p_leave``) and cut into five bands by position:
sorted by ``p_leave`` descending, then employee id, then the remaining
columns, so rank 0 is the highest risk and tied scores are split across
bands.  The ranking is the distributed position numbering of
``operators.ranking``; no step gathers a cohort into one task.

"Pairs" are June rows joined to February cohort rows of the same employee
(an inner join; each match is a pair).  Grid reports list every combination
of board, rank and band, with 0 for empty cells; the grid is generated per
board with ``explode`` over the fixed rank and band levels, never by a cross
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.bins import ADJUSTMENT_BINS, SCENARIO_BINS, Bins
from crewlens.functions.columns import quantile_band, ratio_pct, yes_flag
from crewlens.operators import model
from crewlens.operators.ranking import global_positions, quantile_rank
from crewlens.plans import models
from crewlens.plans.attrition import by_level, load_cohort
from crewlens.plans.people import dedupe_people
from crewlens.session import job_dir
from crewlens.sources import writers
from crewlens.sources.tables import Tables

RANKS = tuple(range(5))
SCENARIOS = (1, 2, 3)
BACKTEST_SINCE = "2022-02-01"


def risk_order(df: DataFrame, score: str = "p_leave") -> list[Column]:
    """Highest score first, then employee id, then every other column (NULLs first)."""
    rest = [c for c in df.columns if c not in (score, "employee_id")]
    return [F.desc(score), F.asc("employee_id")] + [F.col(c).asc_nulls_first() for c in rest]


def rank_by_risk(scored: DataFrame, k: int = 5) -> DataFrame:
    """Add ``rank`` 0..k-1 by position in ``risk_order``."""
    return quantile_rank(scored, risk_order(scored), k)


def attach_rank(feb_ranked: DataFrame, june_ranked: DataFrame) -> DataFrame:
    """Employee-level risk lists of both cohorts: (cohort, employee_id, board, p_leave, rank)."""
    cols = ["employee_id", "management_board", "p_leave", "rank"]
    return feb_ranked.select(F.lit("february").alias("cohort"), *cols).unionByName(
        june_ranked.select(F.lit("june").alias("cohort"), *cols)
    )


def export_rank_lists(lists: DataFrame, out_dir: str) -> None:
    """CSV with a header per cohort, partitioned by management board."""
    writers.write_csv(lists, out_dir, partition_by=["cohort", "management_board"])


def pairs(june_ranked: DataFrame, feb_ranked: DataFrame) -> DataFrame:
    """June rows joined to the February cohort rows of the same employee."""
    j = june_ranked.select(
        "employee_id",
        F.col("management_board").alias("june_board"),
        F.col("rank").alias("june_rank"),
        F.col("current_annualized_rate").alias("june_rate"),
        *[F.col(f"scenario_{k}") for k in SCENARIOS],
    )
    f = feb_ranked.select(
        "employee_id",
        F.col("management_board").alias("feb_board"),
        F.col("rank").alias("feb_rank"),
        F.col("current_annualized_rate").alias("feb_rate"),
        F.col("adjustment_diff").alias("feb_adjustment"),
    )
    return j.join(f, "employee_id", "inner")


def _grid(boards: DataFrame, board_col: str, levels: Sequence[tuple], names: Sequence[str], types: Sequence[str]) -> DataFrame:
    """Every (board, level...) combination: one explode per board over fixed levels."""
    combos = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(combo, names, types)]) for combo in levels])
    return boards.select(board_col, F.explode(combos).alias("_c")).select(board_col, *[F.col(f"_c.{n}") for n in names])


def _band(bins: Bins, pct: Column) -> Column:
    return bins.label(F.round(pct, 6))


def scenario_long(p: DataFrame) -> DataFrame:
    """One row per pair and scenario with the scenario's increase in percent of the June rate."""
    return p.select(
        "employee_id", "june_board", "june_rank",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("scenario"), ratio_pct(f"scenario_{k}", "june_rate").alias("increase_pct"))
                    for k in SCENARIOS
                ]
            )
        ).alias("_s"),
    ).select("employee_id", "june_board", "june_rank", "_s.scenario", F.round("_s.increase_pct", 6).alias("increase_pct"))


def scenario_bands(p: DataFrame) -> DataFrame:
    """Pairs per scenario, June board, June rank and increase band, empty cells included."""
    long = scenario_long(p).withColumn("band", SCENARIO_BINS.label("increase_pct"))
    counts = long.where(F.col("band").isNotNull() & F.col("june_board").isNotNull()).groupBy(
        "scenario", "june_board", "june_rank", "band"
    ).agg(F.count(F.lit(1)).alias("n"))
    boards = p.where(F.col("june_board").isNotNull()).select("june_board").distinct()
    levels = [(s, r, b) for s in SCENARIOS for r in RANKS for b in SCENARIO_BINS.labels]
    grid = _grid(boards, "june_board", levels, ["scenario", "june_rank", "band"], ["int", "int", "string"])
    out = grid.join(counts, ["scenario", "june_board", "june_rank", "band"], "left")
    return out.select(
        "scenario", F.col("june_board").alias("management_board"), F.col("june_rank").alias("rank"),
        "band", F.coalesce("n", F.lit(0)).alias("n"),
    )


def scenario_means(p: DataFrame) -> DataFrame:
    """Pairs and mean increase per scenario, June board and June rank."""
    long = scenario_long(p).where(F.col("june_board").isNotNull())
    return long.groupBy(
        "scenario", F.col("june_board").alias("management_board"), F.col("june_rank").alias("rank")
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("increase_pct").alias("mean_increase_pct"))


def adjustment_bands(p: DataFrame) -> DataFrame:
    """Pairs and mean February rate per February board, February rank and adjustment band."""
    banded = p.withColumn("band", _band(ADJUSTMENT_BINS, F.col("feb_adjustment") * F.lit(100.0)))
    stats = banded.where(F.col("band").isNotNull() & F.col("feb_board").isNotNull()).groupBy(
        "feb_board", "feb_rank", "band"
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("feb_rate").alias("mean_rate"))
    boards = p.where(F.col("feb_board").isNotNull()).select("feb_board").distinct()
    levels = [(r, b) for r in RANKS for b in ADJUSTMENT_BINS.labels]
    grid = _grid(boards, "feb_board", levels, ["feb_rank", "band"], ["int", "string"])
    out = grid.join(stats, ["feb_board", "feb_rank", "band"], "left")
    return out.select(
        F.col("feb_board").alias("management_board"), F.col("feb_rank").alias("rank"), "band",
        F.coalesce("n", F.lit(0)).alias("n"), "mean_rate",
    )


def compare_ranks(p: DataFrame) -> DataFrame:
    """Pairs per June board, February rank and June rank, with June rate and February adjustment."""
    return p.where(F.col("june_board").isNotNull()).groupBy(
        F.col("june_board").alias("management_board"),
        F.col("feb_rank").alias("february_rank"),
        F.col("june_rank").alias("june_rank"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("june_rate").alias("mean_june_rate"),
        F.avg("feb_adjustment").alias("mean_feb_adjustment"),
    )


def board_profile(feb_scored: DataFrame) -> DataFrame:
    """Per February board: headcount, attrition, mean score, mean salary and mean adjustment."""
    return feb_scored.where(F.col("management_board").isNotNull()).groupBy("management_board").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("terminated").alias("attrition"),
        F.avg("p_leave").alias("mean_p_leave"),
        F.avg("current_annualized_rate").alias("mean_rate"),
        F.avg("adjustment_diff").alias("mean_adjustment"),
    )


def profile_change(feb_scored: DataFrame, june_ranked: DataFrame) -> DataFrame:
    """June (board, rank) profiles against the board's February means, for boards with attrition."""
    prior = feb_scored.where(F.col("management_board").isNotNull()).groupBy("management_board").agg(
        F.avg("terminated").alias("prior_attrition"),
        F.avg("p_leave").alias("prior_p_leave"),
        F.avg("current_annualized_rate").alias("prior_rate"),
    )
    june = june_ranked.groupBy("management_board", "rank").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p_leave").alias("mean_p_leave"),
        F.avg("current_annualized_rate").alias("mean_rate"),
    )
    # one row per board on the February side: bounded by the number of boards
    joined = june.join(F.broadcast(prior), "management_board").where(F.col("prior_attrition") > 0)
    rate_change = F.col("mean_rate") - F.col("prior_rate")
    return joined.select(
        "management_board", "rank", "n", "mean_p_leave", "mean_rate",
        "prior_attrition", "prior_p_leave", "prior_rate",
        (F.col("mean_p_leave") - F.col("prior_p_leave")).alias("score_change"),
        rate_change.alias("rate_change"),
        F.when(F.col("mean_rate") != 0, rate_change / F.col("mean_rate") * F.lit(100.0)).alias("rate_change_pct"),
    )


def adjustment_by_rank(feb_ranked: DataFrame) -> DataFrame:
    """Raise percentages per February rank, outcome and adjustment flag."""
    raise_pct = ratio_pct(
        F.col("final_eib_annualized_salary") - F.col("current_annualized_rate"), "current_annualized_rate"
    )
    rows = feb_ranked.where(F.col("received_adjustment").isNotNull()).withColumn("raise_pct", raise_pct)
    return rows.groupBy("rank", "terminated", "received_adjustment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("raise_pct").alias("mean_raise_pct"),
        F.min("raise_pct").alias("min_raise_pct"),
        F.max("raise_pct").alias("max_raise_pct"),
    )


def rank_backtest(feb_ranked: DataFrame, people: DataFrame, since=BACKTEST_SINCE) -> DataFrame:
    """Per February rank: recent leavers against everyone still active, by HR outcome.

    A leaver is ``terminated = 'Yes'`` with a termination on or after
    ``since``; a row without an HR match or with any other value counts as
    active; an older or undated termination is left out.
    """
    hr = dedupe_people(people).select("id_win", F.col("terminated").alias("_t"), "termination_date")
    rows = feb_ranked.select("employee_id", "rank").join(hr, F.col("employee_id") == F.col("id_win"), "left")
    is_yes = F.coalesce(F.col("_t") == F.lit("Yes"), F.lit(False))
    leaver = is_yes & F.coalesce(F.col("termination_date") >= F.lit(since).cast("date"), F.lit(False))
    counts = rows.groupBy("rank").agg(
        F.count_if(~is_yes).alias("n_active"), F.count_if(leaver).alias("n_leavers")
    )
    grid = feb_ranked.sparkSession.range(len(RANKS)).select(F.col("id").cast("int").alias("rank"))
    out = grid.join(F.broadcast(counts), "rank", "left").select(
        "rank", F.coalesce("n_active", F.lit(0)).alias("n_active"), F.coalesce("n_leavers", F.lit(0)).alias("n_leavers")
    )
    total = F.col("n_active") + F.col("n_leavers")
    return out.withColumn("leaver_pct", F.when(total > 0, F.col("n_leavers") * F.lit(100.0) / total))


def unit_outcomes(rosters: DataFrame, people: DataFrame, feb_ranked: DataFrame) -> DataFrame:
    """A business unit's members: February score and rank beside the actual outcome."""
    hr = dedupe_people(people).select("id_win", F.col("terminated").alias("_t"), "termination_category")
    members = rosters.join(hr, rosters.employee_id == hr.id_win, "left").where(
        ~F.col("termination_category").eqNullSafe(F.lit("Involuntary"))
    ).select("unit_code", "employee_id", yes_flag("_t").alias("terminated"))
    ranked = feb_ranked.select("employee_id", "p_leave", "rank")
    return members.join(ranked, "employee_id", "inner").select("unit_code", "employee_id", "terminated", "p_leave", "rank")


def active_risk(feb_scored: DataFrame) -> DataFrame:
    """Mean score and talent-flag shares of active staff per (potential, performance)."""
    rows = feb_scored.where(
        (F.col("terminated") == 0) & F.col("potential").isNotNull() & F.col("performance").isNotNull()
    )
    return rows.groupBy("potential", "performance").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p_leave").alias("mean_p_leave"),
        F.avg("top_talent_2021").alias("top_talent_share"),
        F.avg("hipo_hiper").alias("hipo_share"),
        F.avg("hot_skill").alias("hot_skill_share"),
    )


def active_risk_by_level(feb_scored: DataFrame) -> DataFrame:
    """Score, talent-flag shares and mean adjustment of active staff by potential alone and by performance alone."""
    return by_level(feb_scored.where(F.col("terminated") == 0)).groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p_leave").alias("mean_p_leave"),
        F.avg("top_talent_2021").alias("top_talent_share"),
        F.avg("hipo_hiper").alias("hipo_share"),
        F.avg("hot_skill").alias("hot_skill_share"),
        F.avg(F.col("adjustment_diff") * 100).alias("mean_adjustment_pct"),
    )


def score_curve(feb_scored: DataFrame) -> DataFrame:
    """Scores of active staff from highest to lowest with their position."""
    scores = feb_scored.where(F.col("terminated") == 0).select("p_leave")
    return global_positions(scores, [F.desc("p_leave")], position_col="position").select("position", "p_leave")


def pay_quintiles(current: DataFrame) -> DataFrame:
    """June rows with a rate, in five position-based pay bands, highest pay first."""
    rows = current.where(F.col("current_annualized_rate").isNotNull()).select(
        "employee_id", "current_annualized_rate"
    )
    ranked = global_positions(
        rows, [F.desc("current_annualized_rate"), F.asc("employee_id")], position_col="position", count_col="_n"
    )
    return ranked.select(
        "employee_id", "current_annualized_rate", "position",
        quantile_band("position", "_n", 5).alias("pay_rank"),
    )


def pay_rank_summary(quintiles: DataFrame) -> DataFrame:
    return quintiles.groupBy("pay_rank").agg(
        F.min("current_annualized_rate").alias("min_rate"),
        F.max("current_annualized_rate").alias("max_rate"),
        F.count(F.lit(1)).alias("n"),
    )


# ---------------------------------------------------------------------------
# Model-scored cohorts and runners over a folder of source tables


def model_scored_cohorts(spark: SparkSession, base_dir: str, seed: int = models.DEFAULT_SEED):
    """February cohort and June rows scored with the February model: (feb_scored, june_scored)."""
    cohort = load_cohort(spark, base_dir).persist()
    coefs, _ = models.train_february(cohort, seed)
    feb_scored = models.encode_cohort(cohort).withColumn("p_leave", model.score(coefs, "encoded"))
    june_scored = models.june_encoded(Tables(spark, base_dir).pay_review_current).withColumn(
        "p_leave", model.score(coefs, "encoded")
    )
    drop = ["market_band", "adjustment_band", "encoded"]
    return feb_scored.drop(*drop), june_scored.drop(*drop, "potential_level")


def run_attach_rank(spark: SparkSession, base_dir: str, export_dir: str | None = None) -> DataFrame:
    """Model-scored risk lists of both cohorts, exported as CSV per cohort and board."""
    feb, june = model_scored_cohorts(spark, base_dir)
    lists = attach_rank(rank_by_risk(feb), rank_by_risk(june))
    export_rank_lists(lists, export_dir or f"{job_dir(spark, 'attach_rank')}/lists")
    return lists


def run_pay_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_quintiles(Tables(spark, base_dir).pay_review_current)


def run_pay_rank_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay_rank_summary(pay_quintiles(Tables(spark, base_dir).pay_review_current))


def model_ranked_cohorts(spark: SparkSession, base_dir: str, seed: int = models.DEFAULT_SEED):
    """Both cohorts scored with the February model and ranked: (feb_ranked, june_ranked)."""
    feb, june = model_scored_cohorts(spark, base_dir, seed)
    return rank_by_risk(feb), rank_by_risk(june)


def run_board_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, _ = model_scored_cohorts(spark, base_dir)
    return board_profile(feb)


def run_profile_change(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, june = model_scored_cohorts(spark, base_dir)
    return profile_change(feb, rank_by_risk(june))


def run_scenario_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, june = model_ranked_cohorts(spark, base_dir)
    return scenario_bands(pairs(june, feb))


def run_adjustment_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, june = model_ranked_cohorts(spark, base_dir)
    return adjustment_bands(pairs(june, feb))


def run_scenario_means(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, june = model_ranked_cohorts(spark, base_dir)
    return scenario_means(pairs(june, feb))


def run_compare_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, june = model_ranked_cohorts(spark, base_dir)
    return compare_ranks(pairs(june, feb))


def run_adjustment_by_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, _ = model_scored_cohorts(spark, base_dir)
    return adjustment_by_rank(rank_by_risk(feb))


def run_rank_backtest(spark: SparkSession, base_dir: str, since=BACKTEST_SINCE) -> DataFrame:
    feb, _ = model_scored_cohorts(spark, base_dir)
    return rank_backtest(rank_by_risk(feb), Tables(spark, base_dir).people, since)


def run_unit_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    feb, _ = model_scored_cohorts(spark, base_dir)
    return unit_outcomes(t.unit_rosters, t.people, rank_by_risk(feb))


def run_active_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    feb, _ = model_scored_cohorts(spark, base_dir)
    return active_risk(feb)
