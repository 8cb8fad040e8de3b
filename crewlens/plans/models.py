"""Attrition risk models.

Inputs are encoded as fixed indicator groups: market-ratio band, adjustment
band, potential and performance (15 levels, none dropped).  The February
model is fitted on a seeded 24% training split; every February row is scored
and cut into five risk bands by position (band 0 = highest risk).  The June
cohort arrives with potential as codes 1..4 and percentages as fractions; it
is encoded with the same stored levels and scored with the February model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.bins import ADJUSTMENT_BINS, MARKET_RATIO_BINS
from crewlens.functions.columns import recode
from crewlens.operators import model, woe
from crewlens.operators.ranking import quantile_rank
from crewlens.plans.attrition import PERFORMANCE_LEVELS, POTENTIAL_LEVELS, load_cohort

GROUPS = (
    model.LevelGroup("market_band", "market_band", MARKET_RATIO_BINS.labels),
    model.LevelGroup("adjustment_band", "adjustment_band", ADJUSTMENT_BINS.labels),
    model.LevelGroup("potential", "potential", POTENTIAL_LEVELS),
    model.LevelGroup("performance", "performance", PERFORMANCE_LEVELS),
)

# June potential codes and the February level each stands for.
POTENTIAL_CODES = {1: "Too Early to Rank", 2: "Low", 3: "Medium", 4: "High"}

# Train / validation / unused-test proportions of the February split.
SPLIT_FRACTIONS = (("train", 0.24), ("validation", 0.06), ("test", 0.70))
DEFAULT_SEED = 42


def _pct6(c) -> F.Column:
    return F.round(c * F.lit(100.0), 6)


def encode_cohort(cohort: DataFrame) -> DataFrame:
    """Cohort rows plus ``market_band``, ``adjustment_band`` and the 15 indicators ``encoded``."""
    banded = cohort.withColumn(
        "market_band", MARKET_RATIO_BINS.label("final_market_ratio")
    ).withColumn("adjustment_band", ADJUSTMENT_BINS.label(_pct6(F.col("adjustment_diff"))))
    return banded.withColumn("encoded", model.encode_levels(GROUPS))


def one_hot_cohort(cohort: DataFrame) -> DataFrame:
    """Per cohort row: the four model inputs, their 15 indicators and the leaver label."""
    return encode_cohort(cohort).select(
        "employee_id", "market_band", "adjustment_band", F.col("potential").cast("string").alias("potential"),
        "performance", "encoded", "terminated",
    )


def june_encoded(current: DataFrame) -> DataFrame:
    """June rows on the February inputs: percentages from fractions, potential from codes.

    All June columns are kept; the potential label used for encoding is
    ``potential_level`` (the original code column stays as it is).
    """
    banded = current.select(
        "*",
        MARKET_RATIO_BINS.label(_pct6(F.col("market_ratio"))).alias("market_band"),
        ADJUSTMENT_BINS.label(_pct6(F.col("total_pct_adjustment"))).alias("adjustment_band"),
        recode(F.col("potential"), POTENTIAL_CODES).alias("potential_level"),
    )
    groups = [g if g.name != "potential" else model.LevelGroup("potential", "potential_level", g.levels) for g in GROUPS]
    return banded.withColumn("encoded", model.encode_levels(groups))


def fit_cohort(encoded: DataFrame, C: float = 1.0) -> model.Coefficients:
    return model.fit_logistic(encoded, "encoded", "terminated", model.encoded_names(GROUPS), C=C)


def attrition_coefficients(encoded: DataFrame) -> DataFrame:
    """Coefficient table of the whole-cohort fit."""
    return fit_cohort(encoded).table(encoded.sparkSession)


def attrition_confusion(encoded: DataFrame) -> DataFrame:
    coefs = fit_cohort(encoded)
    return model.confusion_counts(encoded, "terminated", model.score(coefs, "encoded"))


def coefficient_extremes(encoded: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest and smallest coefficients with display labels."""
    table = attrition_coefficients(encoded).where(F.col("feature") != F.lit("intercept"))
    out = model.top_bottom(table, "coefficient", k, ["feature", "level"])
    return out.select(
        "side", F.col("position").cast("int").alias("position"), "feature", "level",
        F.concat("feature", F.lit(": "), "level").alias("label"), "coefficient",
    )


def split_rows(cohort: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return model.hash_split(cohort.select("employee_id"), "employee_id", SPLIT_FRACTIONS, seed)


def sample_per_class(cohort: DataFrame, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` candidate rows per leaver class; candidates have both bands."""
    candidates = one_hot_cohort(cohort).where(
        F.col("market_band").isNotNull() & F.col("adjustment_band").isNotNull()
    ).select("employee_id", "terminated", "market_band", "adjustment_band")
    return model.sample_per_class(candidates, "terminated", "employee_id", n, seed)


def train_february(cohort: DataFrame, seed: int = DEFAULT_SEED, C: float = 1.0):
    """Fit on the training split; returns (coefficients, encoded rows with their split)."""
    encoded = one_hot_cohort(cohort)
    with_split = model.hash_split(encoded, "employee_id", SPLIT_FRACTIONS, seed)
    coefs = fit_cohort(with_split.where(F.col("split") == F.lit("train")), C)
    return coefs, with_split


def attrition_risk_model(cohort: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score every February row with the model trained on its split; rank into quintiles.

    ``p_leave`` is the probability of leaving and ``p_stay`` its complement;
    rank 0 holds the highest ``p_leave``.
    """
    coefs, rows = train_february(cohort, seed)
    scored = rows.select("employee_id", "split", "terminated", model.score(coefs, "encoded").alias("p_leave"))
    scored = scored.withColumn("p_stay", F.lit(1.0) - F.col("p_leave"))
    return quantile_rank(scored, [F.desc("p_leave"), F.asc("employee_id")])


def score_later_cohort(cohort: DataFrame, current: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score the June cohort with the February model and rank within June."""
    coefs, _ = train_february(cohort, seed)
    june = june_encoded(current)
    scored = june.select("employee_id", "management_board", model.score(coefs, "encoded").alias("p_leave"))
    scored = scored.withColumn("p_stay", F.lit(1.0) - F.col("p_leave"))
    return quantile_rank(scored, [F.desc("p_leave"), F.asc("employee_id")])


def _finite(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def woe_model(cohort: DataFrame, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Logistic regression on the WoE of market band and adjustment band, class-balanced sample.

    WoE is computed over the whole cohort; rows whose WoE is missing or not
    finite are dropped (only on the two model columns), then ``n`` rows per
    class are drawn and the model is fitted on them.
    """
    encoded = one_hot_cohort(cohort)
    long = woe.long_levels(encoded, [("market_band", F.col("market_band")), ("adjustment_band", F.col("adjustment_band"))], "terminated")
    table = woe.woe_table(long, "terminated").select("feature", "level", "woe")
    # one row per (feature, level): bounded by the number of band labels
    mk = F.broadcast(table.where(F.col("feature") == "market_band").select(F.col("level").alias("market_band"), F.col("woe").alias("market_woe")))
    ad = F.broadcast(table.where(F.col("feature") == "adjustment_band").select(F.col("level").alias("adjustment_band"), F.col("woe").alias("adjustment_woe")))
    rows = encoded.join(mk, "market_band", "left").join(ad, "adjustment_band", "left")
    rows = rows.where(_finite("market_woe") & _finite("adjustment_woe"))
    sample = model.sample_per_class(
        rows.select("employee_id", "terminated", "market_woe", "adjustment_woe"), "terminated", "employee_id", n, seed
    )
    data = sample.select(F.array("market_woe", "adjustment_woe").alias("x"), "terminated")
    coefs = model.fit_logistic(data, "x", "terminated", [("market_band_woe", None), ("adjustment_band_woe", None)])
    return coefs.table(cohort.sparkSession).select("feature", "coefficient", "odds", "probability")


# ---------------------------------------------------------------------------
# Runners over a folder of source tables: (spark, base_dir) -> DataFrame


def run_one_hot_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_hot_cohort(load_cohort(spark, base_dir))


def run_attrition_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_coefficients(one_hot_cohort(load_cohort(spark, base_dir)))


def run_attrition_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_confusion(one_hot_cohort(load_cohort(spark, base_dir)))


def run_coefficient_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return coefficient_extremes(one_hot_cohort(load_cohort(spark, base_dir)))


def run_split_rows(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return split_rows(load_cohort(spark, base_dir), seed)


def run_sample_per_class(spark: SparkSession, base_dir: str, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_per_class(load_cohort(spark, base_dir), n, seed)


def run_attrition_risk_model(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return attrition_risk_model(load_cohort(spark, base_dir).persist(), seed)


def run_score_later_cohort(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    from crewlens.sources.tables import Tables

    return score_later_cohort(load_cohort(spark, base_dir).persist(), Tables(spark, base_dir).pay_review_current, seed)


def run_woe_model(spark: SparkSession, base_dir: str, n: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    return woe_model(load_cohort(spark, base_dir).persist(), n, seed)


def attrition_model_validation(cohort: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Accuracy and confusion counts of the February model on its validation split."""
    coefs, rows = train_february(cohort, seed)
    held_out = rows.where(F.col("split") == F.lit("validation"))
    return model.confusion_counts(held_out, "terminated", model.score(coefs, "encoded"))


def run_attrition_model_validation(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return attrition_model_validation(load_cohort(spark, base_dir).persist(), seed)
