"""Weight of evidence (WoE), information value (IV) and binning-table statistics.

Inputs are long frames of (feature, level, label) built with ``unpivot``-style
explodes, so any number of features costs one pass and one shuffle.  All
per-feature totals are windows over the grouped table, which has one row per
(feature, level) and stays small whatever the row count.

Sign convention: ``woe = ln(non-event share / event share)``, so a negative
WoE means more events (more attrition) than average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_levels(df: DataFrame, features: Sequence[tuple[str, Column]], label: str) -> DataFrame:
    """(feature, level, label) rows, one per input row and feature; NULL levels dropped."""
    exploded = df.select(
        F.col(label).cast("int").alias("_label"),
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("feature"), level.cast("string").alias("level")) for name, level in features])
        ).alias("_p"),
    )
    return exploded.select("_p.feature", "_p.level", F.col("_label").alias(label)).where(F.col("level").isNotNull())


def _ln_ratio(num: Column, den: Column) -> Column:
    return F.when((num > 0) & (den > 0), F.log(num / den))


def woe_table(long: DataFrame, label: str) -> DataFrame:
    """Per (feature, level): n, events, non_events, woe, iv_part and the feature's IV."""
    grouped = long.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("long").alias("events")
    ).withColumn("non_events", F.col("n") - F.col("events"))
    per_feature = Window.partitionBy("feature")
    # NULL for a feature without events or without non-events
    e_share = F.try_divide("events", F.sum("events").over(per_feature))
    m_share = F.try_divide("non_events", F.sum("non_events").over(per_feature))
    woe = F.when((F.col("events") > 0) & (F.col("non_events") > 0), _ln_ratio(m_share, e_share))
    out = grouped.withColumn("woe", woe).withColumn("iv_part", (m_share - e_share) * F.col("woe"))
    return out.withColumn("feature_iv", F.sum("iv_part").over(per_feature))


def binning_table(df: DataFrame, bin_label: Column, label: str, missing: str = "Missing",
                  totals: str = "Totals") -> DataFrame:
    """Full binning table of one binned variable with ``Missing`` and ``Totals`` rows.

    Per bin: n, share of all rows, events, non_events, event_rate, woe,
    iv and Jensen-Shannon divergence ``js``.  woe, iv and js are NULL when the
    bin has no events or no non-events.
    """
    labelled = df.select(F.coalesce(bin_label, F.lit(missing)).alias("bin"), F.col(label).cast("int").alias("_y"))
    grouped = labelled.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("events"))
    spark = df.sparkSession
    # the Missing row exists even when no row is missing
    grouped = grouped.unionByName(
        spark.createDataFrame([(missing, 0, 0)], "bin string, n long, events long")
    ).groupBy("bin").agg(F.sum("n").alias("n"), F.sum("events").alias("events"))
    grouped = grouped.withColumn("non_events", F.col("n") - F.col("events"))
    everything = Window.partitionBy()
    rows, big_e, big_n = (F.sum("n").over(everything), F.sum("events").over(everything),
                          F.sum("non_events").over(everything))
    p = F.try_divide("events", big_e)
    q = F.try_divide("non_events", big_n)
    valid = (F.col("events") > 0) & (F.col("non_events") > 0) & (big_e > 0) & (big_n > 0)
    woe = F.when(valid, F.log(q / p))
    js = F.when(valid, F.lit(0.5) * (p * F.log(F.lit(2.0) * p / (p + q)) + q * F.log(F.lit(2.0) * q / (p + q))))
    table = grouped.select(
        "bin", "n",
        F.when(rows > 0, F.col("n") / rows).alias("share"),
        "events", "non_events",
        F.when(F.col("n") > 0, F.col("events") / F.col("n")).alias("event_rate"),
        woe.alias("woe"),
        (F.when(valid, q - p) * woe).alias("iv"),
        js.alias("js"),
    )
    total = table.agg(
        F.lit(totals).alias("bin"),
        F.sum("n").alias("n"),
        F.when(F.sum("n") > 0, F.lit(1.0)).alias("share"),
        F.sum("events").alias("events"),
        F.sum("non_events").alias("non_events"),
        F.when(F.sum("n") > 0, F.sum("events") / F.sum("n")).alias("event_rate"),
        F.lit(None).cast("double").alias("woe"),
        F.sum("iv").alias("iv"),
        F.sum("js").alias("js"),
    )
    return table.unionByName(total)


def binning_quality(long_with_order: DataFrame, label: str) -> DataFrame:
    """Per feature: IV, Gini (2 AUC - 1) and Kolmogorov-Smirnov over its bins.

    Input rows carry (feature, level, ordinal, label); ``ordinal`` orders the
    bins by their edges.  AUC is the chance that a random event row sits in a
    bin of higher event rate than a random non-event row, ties counting one
    half.  All three are NULL for a feature without events or non-events.
    """
    bins = long_with_order.groupBy("feature", "level", "ordinal").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("long").alias("e")
    ).withColumn("m", F.col("n") - F.col("e"))
    per_feature = Window.partitionBy("feature")
    big_e, big_m = F.sum("e").over(per_feature), F.sum("m").over(per_feature)
    bins = bins.withColumn("tot_e", big_e).withColumn("tot_m", big_m).withColumn("rate", F.col("e") / F.col("n"))
    p, q = F.try_divide("e", "tot_e"), F.try_divide("m", "tot_m")
    bins = bins.withColumn(
        "iv_part", F.when((F.col("e") > 0) & (F.col("m") > 0), (q - p) * F.log(q / p))
    )
    by_edge = per_feature.orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.withColumn(
        "ks_gap", F.abs(F.try_divide(F.sum("e").over(by_edge), F.col("tot_e")) - F.try_divide(F.sum("m").over(by_edge), F.col("tot_m")))
    )
    # AUC over bins grouped by event rate
    rates = bins.groupBy("feature", "rate").agg(
        F.sum("e").alias("e_r"), F.sum("m").alias("m_r"), F.first("tot_e").alias("tot_e"), F.first("tot_m").alias("tot_m")
    )
    below = Window.partitionBy("feature").orderBy("rate").rowsBetween(Window.unboundedPreceding, -1)
    rates = rates.withColumn("m_below", F.coalesce(F.sum("m_r").over(below), F.lit(0)))
    auc = rates.groupBy("feature").agg(
        F.sum(F.try_divide("e_r", "tot_e") * F.try_divide(F.col("m_below") + F.lit(0.5) * F.col("m_r"), F.col("tot_m"))).alias("auc")
    )
    stats = bins.groupBy("feature").agg(
        F.sum("iv_part").alias("iv"), F.max("ks_gap").alias("ks"),
        F.first("tot_e").alias("tot_e"), F.first("tot_m").alias("tot_m"),
    )
    ok = (F.col("tot_e") > 0) & (F.col("tot_m") > 0)
    return stats.join(auc, "feature").select(
        "feature",
        F.when(ok, F.col("iv")).alias("iv"),
        F.when(ok, F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"),
        F.when(ok, F.col("ks")).alias("ks"),
    )
