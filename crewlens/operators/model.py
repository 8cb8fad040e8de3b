"""Attrition models on Spark MLlib.

* ``encode_levels`` builds fixed 0/1 indicator vectors from stored level lists,
  so a cohort scored later gets exactly the training columns (an unseen or
  missing level encodes as all zeros in its group).
* ``fit_logistic`` fits binary logistic regression with an L2 penalty
  ``0.5 * |w|^2 / C`` on the summed log-loss, an unpenalised intercept and
  unscaled features.  MLlib minimises the *mean* log-loss plus
  ``regParam * 0.5 * |w|^2``, so ``regParam = 1 / (C * n)``.  Gradients are
  aggregated across executors; only the coefficients reach the driver.
* ``score`` applies a coefficient table as a built-in Column expression, so
  scoring stays inside whole-stage code generation.
* ``hash_split`` and ``sample_per_class`` draw reproducible random subsets
  from a seeded hash of the key, independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LevelGroup:
    """One categorical input: its name, the column holding its label, and its stored levels."""

    name: str
    column: str
    levels: tuple[str, ...]


def encoded_names(groups: Sequence[LevelGroup]) -> list[tuple[str, str]]:
    return [(g.name, level) for g in groups for level in g.levels]


def encode_levels(groups: Sequence[LevelGroup], out: str = "encoded") -> Column:
    """Array of 0/1 ints: one entry per stored level, 1 where the row's value equals it."""
    return F.array(
        *[
            F.when(F.col(g.column) == F.lit(level), F.lit(1)).otherwise(F.lit(0))
            for g in groups
            for level in g.levels
        ]
    ).alias(out)


@dataclass(frozen=True)
class Coefficients:
    """A fitted logistic model: intercept and one weight per encoded input."""

    intercept: float
    weights: tuple[float, ...]
    names: tuple[tuple[str, str | None], ...]

    def table(self, spark: SparkSession) -> DataFrame:
        """(feature, level, coefficient, odds, probability); the intercept has feature 'intercept'."""
        rows = [("intercept", None, float(self.intercept))]
        rows += [(f, level, float(w)) for (f, level), w in zip(self.names, self.weights)]
        df = spark.createDataFrame(rows, "feature string, level string, coefficient double")
        odds = F.exp("coefficient")
        return df.select("feature", "level", "coefficient", odds.alias("odds"), (odds / (F.lit(1.0) + odds)).alias("probability"))


ROWS_PER_TASK = 100_000


def require_two_classes(df: DataFrame, label: str, weight: str) -> int:
    """Row count of the weighted training data; raises when all rows share one label."""
    stats = df.agg(F.coalesce(F.sum(weight), F.lit(0.0)).alias("n"), F.count_distinct(label).alias("k")).first()
    if stats["k"] < 2:
        raise ValueError(f"training data needs both classes of {label!r}; got {stats['k']} over {stats['n']:.0f} rows")
    return int(stats["n"])


def fit_logistic(
    df: DataFrame,
    features: str,
    label: str,
    names: Sequence[tuple[str, str | None]],
    C: float = 1.0,
    tol: float = 1e-12,
    max_iter: int = 1000,
) -> Coefficients:
    """L2 logistic regression on an array<int|double> feature column (see module docstring).

    Rows with equal features and label become one row with their number as its
    weight, so an optimizer step passes over the different inputs only.
    Raises when the fit has not converged after ``max_iter`` steps.
    """
    inputs = df.select(F.col(features).cast("array<double>").alias("features"), F.col(label).cast("double").alias("label"))
    data = (
        inputs.groupBy("features", "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("features", array_to_vector("features"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n = require_two_classes(data, "label", "weight")
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=1.0 / (C * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=tol,
            maxIter=max_iter,
            family="binomial",
        )
        # every optimizer step runs one task per partition, so few rows go into few partitions
        model = lr.fit(data.coalesce(data.count() // ROWS_PER_TASK + 1))
        if model.summary.totalIterations >= max_iter:
            raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")
    finally:
        data.unpersist()
    return Coefficients(float(model.intercept), tuple(float(w) for w in model.coefficients), tuple(names))


def linear_score(coefs: Coefficients, features: str) -> Column:
    """``b + w . x`` for an array feature column, with literal weights."""
    terms = [F.col(features)[i].cast("double") * F.lit(w) for i, w in enumerate(coefs.weights)]
    total = F.lit(coefs.intercept)
    for t in terms:
        total = total + t
    return total


def score(coefs: Coefficients, features: str) -> Column:
    """Probability of the positive class: ``1 / (1 + exp(-(b + w . x)))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(coefs, features)))


def confusion_counts(df: DataFrame, label: str, prob: Column, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp at ``prob > threshold`` and the accuracy, as one row."""
    pred = (prob > F.lit(threshold)).cast("int")
    y = F.col(label)
    out = df.agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.select(
        "tn", "fp", "fn", "tp",
        F.when(F.col("_rows") > 0, (F.col("tn") + F.col("tp")) / F.col("_rows")).alias("accuracy"),
    )


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 8 hex digits of ``md5('<seed>:<key>')``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(16**8))


def hash_split(df: DataFrame, key: str, fractions: Sequence[tuple[str, float]], seed: int, out: str = "split") -> DataFrame:
    """Assign each row a named split by cumulative thresholds on ``unit_hash(key, seed)``.

    Rows with equal keys always share a split, on any cluster layout.
    """
    u = unit_hash(F.col(key), seed)
    expr = None
    edge = 0.0
    for name, share in fractions[:-1]:
        edge += share
        expr = F.when(u < F.lit(edge), F.lit(name)) if expr is None else expr.when(u < F.lit(edge), F.lit(name))
    last = F.lit(fractions[-1][0])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def sample_per_class(df: DataFrame, label: str, key: str, n: int, seed: int, classes: Sequence = (0, 1)) -> DataFrame:
    """Exactly ``n`` distinct rows of each class (all of them when fewer), chosen by a seeded hash.

    Each class is a top-``n`` by hash, which Spark runs as a per-partition
    top-k followed by a merge of ``n`` rows per partition; no class is ever
    gathered into one task.
    """
    rows = df.distinct()
    order = [unit_hash(F.col(key), seed)] + [F.col(c).asc_nulls_first() for c in rows.columns]
    picked = [rows.where(F.col(label) == F.lit(c)).orderBy(*order).limit(n) for c in classes]
    out = picked[0]
    for more in picked[1:]:
        out = out.unionByName(more)
    return out


def top_bottom(table: DataFrame, value: str, k: int, tie_cols: Sequence[str]) -> DataFrame:
    """The ``k`` largest (side 'top') and ``k`` smallest (side 'bottom') rows of a small table."""
    ties = [F.col(c).asc_nulls_first() for c in tie_cols]
    top = table.withColumn("position", F.row_number().over(Window.orderBy(F.desc(value), *ties)))
    bottom = table.withColumn("position", F.row_number().over(Window.orderBy(F.asc(value), *ties)))
    return top.where(F.col("position") <= k).withColumn("side", F.lit("top")).unionByName(
        bottom.where(F.col("position") <= k).withColumn("side", F.lit("bottom"))
    )
