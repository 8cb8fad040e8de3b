"""General DataFrame steps used when preparing workbooks and exports.

Each is a thin, strict layer over one Spark call where Spark's own behaviour
would hide a mistake: ``drop`` ignores unknown names, ``toDF`` accepts
colliding names, ``cast`` either fails or silently yields NULL without saying
how often.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.sources.exports import whole_number


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, raising when one does not exist (``DataFrame.drop`` would ignore it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def normalize_name(name: str) -> str:
    """``-`` and space become ``_``, runs of ``_`` collapse, ``?`` is removed, lower-case."""
    return re.sub("_+", "_", name.replace("-", "_").replace(" ", "_")).replace("?", "").lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name``; raise when two names collide."""
    names = [normalize_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"normalised column names collide: {dupes}")
    return df.toDF(*names)


def add_lineage(df: DataFrame, loaded_at, file_col: str = "src_file_nm", time_col: str = "rec_cre_tms") -> DataFrame:
    """Stamp the load time and the source file name of each row (file sources only)."""
    return df.withColumn(time_col, F.lit(loaded_at).cast("timestamp_ntz")).withColumn(
        file_col, F.col("_metadata.file_name")
    )


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast the listed columns that exist, per value; failures become NULL.

    Returns the cast frame and a one-row-per-column report of how many
    non-NULL values failed.  Integer targets go through decimal, so ``'12.0'``
    casts to 12 instead of failing, while ``'12.5'`` counts as a failure.
    """
    present = {c: t for c, t in types.items() if c in df.columns}
    cast_cols = {}
    for c, t in present.items():
        src = F.col(c)
        if t in ("int", "bigint", "long", "smallint", "tinyint"):
            cast_cols[c] = whole_number(src, t)
        else:
            cast_cols[c] = src.try_cast(t)
    out = df.withColumns(cast_cols)
    if not present:
        return out, df.sparkSession.createDataFrame([], "column_name string, target_type string, failures long")
    failures = df.select(
        *[
            F.count_if(F.col(c).isNotNull() & cast_cols[c].isNull()).alias(c)
            for c in present
        ]
    )
    stacked = failures.select(
        F.stack(F.lit(len(present)), *[x for c in present for x in (F.lit(c), F.lit(present[c]), F.col(c).cast("long"))]).alias(
            "column_name", "target_type", "failures"
        )
    )
    return out, stacked


def exclude_value(c: Column | str, value) -> Column:
    """Inequality that keeps missing values (``NULL`` is not equal to ``value``)."""
    col = F.col(c) if isinstance(c, str) else c
    return ~col.eqNullSafe(F.lit(value))


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join two periods; columns present on both sides (other than keys) get suffixes."""
    clash = [c for c in left.columns if c in right.columns and c not in on]
    lf = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rf = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lf.join(rf, list(on), how)


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "Attribute", value: str = "Category") -> DataFrame:
    """Wide to long: one row per id row and column, values cast to text."""
    wide = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot(list(ids), list(cols), var, value)


def dense_counts(df: DataFrame, keys: Sequence[str], levels: Mapping[str, Sequence]) -> DataFrame:
    """Counts over ``keys`` with every combination present, 0 for empty ones.

    Keys listed in ``levels`` take those fixed levels; the other keys take the
    distinct values found.  The grid is built by exploding fixed levels over
    the distinct values, not by a cross join.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = [k for k in keys if k not in levels]
    fixed = [k for k in keys if k in levels]
    if found:
        grid = df.select(*found).distinct()
    else:
        grid = df.sparkSession.range(1).select()
    for k in fixed:
        grid = grid.withColumn(k, F.explode(F.array(*[F.lit(v) for v in levels[k]])))
    return grid.join(counts, list(keys), "left").select(*keys, F.coalesce("n", F.lit(0)).alias("n"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def woe_encode(df: DataFrame, table: DataFrame, features: Sequence[str], suffix: str = "_woe") -> DataFrame:
    """Replace each category with its weight of evidence from a (feature, level, woe) table.

    The table has one row per (feature, level), bounded by the number of
    levels, so each lookup is a broadcast left join.
    """
    out = df
    for f in features:
        lookup = table.where(F.col("feature") == F.lit(f)).select(
            F.col("level").alias(f"_{f}_level"), F.col("woe").alias(f + suffix)
        )
        out = out.join(F.broadcast(lookup), out[f].cast("string") == F.col(f"_{f}_level"), "left").drop(f"_{f}_level")
    return out


def drop_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose listed columns are NULL, NaN or infinite (only those columns count)."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return df.where(cond)


def score_curve(df: DataFrame, score: str, key: str) -> DataFrame:
    """Scores in descending order with their 0-based position (distributed numbering)."""
    from crewlens.operators.ranking import global_positions

    return global_positions(df.select(key, score), [F.desc(score), F.asc(key)])


def value_share(df: DataFrame, col: str) -> DataFrame:
    """Counts of each non-NULL value with its share of the non-NULL rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
