"""Supervised optimal binning against a binary label.

Spark makes the only pass over the rows: numeric features get up to
``max_prebins`` quantile pre-bins (cut points from ``percentile_approx``, one
aggregation for all features), categorical features use their levels, and
one grouped count gives rows and events per (feature, pre-bin).

The merge then works on those small count tables, one feature per group of
``applyInPandas``: a dynamic programme over the ordered pre-bins (numeric by
value, categorical by event rate) chooses the contiguous grouping with the
largest information value, subject to

* every bin holding at least ``min_bin_share`` of the feature's rows,
* every bin holding both events and non-events (finite WoE),
* at most ``max_bins`` bins, and
* optionally a monotone event rate (``'ascending'``, ``'descending'``, or
  ``'auto'`` = the better of the two).

The objective follows the mathematical-programming view of optimal binning
(Navas-Palencia, 2020); pre-binning by quantiles instead of a decision tree
means cut points can differ from other tools.  Rows with a missing value form
their own ``Missing`` bin and are not merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.workers import ship_with_tasks

RESULT_SCHEMA = (
    "feature string, bin int, label string, n long, events long, non_events long, "
    "event_rate double, woe double, iv double, feature_iv double"
)


def prebin_counts(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_prebins: int = 20,
) -> DataFrame:
    """Rows and events per (feature, pre-bin); NULL values counted as pre-bin -1."""
    qs = [i / max_prebins for i in range(1, max_prebins)]
    cuts_row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), qs, 10000).alias(c) for c in numeric]
    ).first() if numeric else {}
    parts = []
    for c in numeric:
        cuts = sorted({float(x) for x in (cuts_row[c] or []) if x is not None and not math.isnan(x)})
        v = F.col(c).cast("double")
        arr = F.array(*[F.lit(x) for x in cuts]) if cuts else F.array().cast("array<double>")
        index = F.when(v.isNull() | F.isnan(v), F.lit(-1)).otherwise(
            F.size(F.filter(arr, lambda x: x <= v))
        )
        lo = F.get(arr, (index - 1).cast("int"))
        hi = F.get(arr, index.cast("int"))
        parts.append(
            F.struct(F.lit(c).alias("feature"), F.lit("numeric").alias("kind"), index.cast("long").alias("prebin"),
                     lo.cast("double").alias("lo"), hi.cast("double").alias("hi"), F.lit(None).cast("string").alias("level"))
        )
    for c in categorical:
        level = F.col(c).cast("string")
        parts.append(
            F.struct(F.lit(c).alias("feature"), F.lit("categorical").alias("kind"),
                     F.when(level.isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long").alias("prebin"),
                     F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), level.alias("level"))
        )
    long = df.select(F.col(label).cast("int").alias("_y"), F.explode(F.array(*parts)).alias("_p")).select("_p.*", "_y")
    return long.groupBy("feature", "kind", "prebin", "lo", "hi", "level").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("events")
    )


def bound_levels(counts: DataFrame, most: int) -> DataFrame:
    """``counts`` with the levels of each categorical feature summed into about ``most`` groups at most.

    Features with few levels keep them.  Otherwise levels with a fair share of
    the rows stand alone, and the many small ones are grouped with those of a
    similar event rate.  No level is dropped: ``levels`` lists a group's own.
    """
    is_level = (F.col("kind") == "categorical") & (F.col("prebin") >= 0)
    rate = F.col("events") / F.col("n")
    steps = [i / most for i in range(1, most)]
    # one row per feature
    shape = counts.where(is_level).groupBy("feature").agg(
        F.count(F.lit(1)).alias("_k"), F.sum("n").alias("_rows"), F.percentile_approx(rate, steps, 10000).alias("_cuts"))
    alone = (F.col("_k") <= most) | (F.col("n") * most >= F.col("_rows"))
    placed = counts.join(F.broadcast(shape), "feature", "left").withColumns({
        "_alone": F.when(~is_level | alone, F.col("level")),
        "_step": F.when(is_level & ~alone, F.size(F.filter("_cuts", lambda x: x <= rate))),
    })
    return placed.groupBy("feature", "kind", "prebin", "lo", "hi", "_alone", "_step").agg(
        F.sum("n").alias("n"), F.sum("events").alias("events"), F.sort_array(F.collect_list("level")).alias("levels")
    ).drop("_alone", "_step")


def _iv_terms(e: float, m: float, big_e: float, big_m: float) -> tuple[float | None, float | None]:
    if e <= 0 or m <= 0 or big_e <= 0 or big_m <= 0:
        return None, None
    p, q = e / big_e, m / big_m
    woe = math.log(q / p)
    return woe, (q - p) * woe


def best_grouping(n: Sequence[int], e: Sequence[int], min_share: float, max_bins: int, trend: str | None):
    """Contiguous grouping of pre-bins with the largest IV (list of (start, end) pairs), or None."""
    k = len(n)
    total_n, total_e = sum(n), sum(e)
    total_m = total_n - total_e
    if k == 0 or total_e == 0 or total_m == 0:
        return None
    cn = [0] * (k + 1)
    ce = [0] * (k + 1)
    for i in range(k):
        cn[i + 1] = cn[i] + n[i]
        ce[i + 1] = ce[i] + e[i]
    min_rows = min_share * total_n

    def group(i, j):
        rows, ev = cn[j] - cn[i], ce[j] - ce[i]
        if rows < min_rows or ev == 0 or ev == rows:
            return None
        _, iv = _iv_terms(ev, rows - ev, total_e, total_m)
        return iv, ev / rows

    trends = ["ascending", "descending"] if trend == "auto" else [trend]
    best = None
    for t in trends:
        # states ending at pre-bin boundary j: (bins used, start of last group) -> (iv, previous state)
        states = {0: {(0, -1): (0.0, None)}}
        for j in range(1, k + 1):
            here = {}
            for i in range(j):
                g = group(i, j)
                if g is None or i not in states:
                    continue
                iv, rate = g
                for (used, last), (val, _) in states[i].items():
                    if used >= max_bins:
                        continue
                    if t is not None and last >= 0:
                        prev_rate = (ce[i] - ce[last]) / (cn[i] - cn[last])
                        if (t == "ascending" and rate < prev_rate) or (t == "descending" and rate > prev_rate):
                            continue
                    key = (used + 1, i)
                    cand = val + iv
                    if key not in here or cand > here[key][0]:
                        here[key] = (cand, (i, used, last))
            if here:
                states[j] = here
        if k not in states:
            continue
        (used, last), (val, prev) = max(states[k].items(), key=lambda kv: kv[1][0])
        if best is None or val > best[0]:
            groups, end, node = [], k, (used, last, prev)
            while node[0] > 0:
                used, last, prev = node
                groups.append((last, end))
                end = prev[0]
                node = (prev[1], prev[2], states[prev[0]][(prev[1], prev[2])][1]) if prev[1] > 0 else (0, -1, None)
            best = (val, groups[::-1])
    return None if best is None else best[1]


def _merge_feature(min_share: float, max_bins: int, trend: str | None):
    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        feature = pdf["feature"].iloc[0]
        kind = pdf["kind"].iloc[0]
        missing = pdf[pdf["prebin"] < 0]
        present = pdf[pdf["prebin"] >= 0].copy()
        if kind == "numeric":
            present = present.sort_values("prebin")
        else:
            present["rate"] = present["events"] / present["n"]
            present["first"] = [levels[0] for levels in present["levels"]]
            present = present.sort_values(["rate", "first"])
        n = present["n"].astype(int).tolist()
        e = present["events"].astype(int).tolist()
        groups = best_grouping(n, e, min_share, max_bins, trend if kind == "numeric" else None)
        if groups is None:
            groups = [(0, len(n))] if n else []
        big_e = float(pdf["events"].sum())
        big_m = float(pdf["n"].sum() - pdf["events"].sum())
        rows = []
        for b, (i, j) in enumerate(groups):
            part = present.iloc[i:j]
            rn, re_ = int(part["n"].sum()), int(part["events"].sum())
            if kind == "numeric":
                lo, hi = part["lo"].iloc[0], part["hi"].iloc[-1]
                left = "-inf" if pd.isna(lo) else f"{lo:g}"
                right = "inf" if pd.isna(hi) else f"{hi:g}"
                label = f"[{left}, {right})"
            else:
                label = "[" + ", ".join(sorted(str(x) for levels in part["levels"] for x in levels)) + "]"
            woe, iv = _iv_terms(re_, rn - re_, big_e, big_m)
            rows.append((feature, b, label, rn, re_, rn - re_, re_ / rn if rn else None, woe, iv))
        if len(missing):
            rn, re_ = int(missing["n"].sum()), int(missing["events"].sum())
            woe, iv = _iv_terms(re_, rn - re_, big_e, big_m)
            rows.append((feature, -1, "Missing", rn, re_, rn - re_, re_ / rn if rn else None, woe, iv))
        out = pd.DataFrame(rows, columns=["feature", "bin", "label", "n", "events", "non_events", "event_rate", "woe", "iv"])
        out["feature_iv"] = out["iv"].dropna().sum() if out["iv"].notna().any() else None
        return out

    return merge


def optimal_bins(
    df: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_prebins: int = 20,
    min_bin_share: float = 0.05,
    max_bins: int = 10,
    monotonic: str | None = "auto",
    max_levels: int = 40,
) -> DataFrame:
    """Optimal bins per feature: one row per bin (and a ``Missing`` row where values are missing).

    The merge of a feature sees at most ``max_prebins`` numeric pre-bins, or
    roughly twice ``max_levels`` groups of levels (see ``bound_levels``).
    """
    counts = bound_levels(prebin_counts(df, label, numeric, categorical, max_prebins), max_levels)
    return counts.groupBy("feature").applyInPandas(_merge_feature(min_bin_share, max_bins, monotonic), RESULT_SCHEMA)


ship_with_tasks(__name__)
