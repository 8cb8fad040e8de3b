"""De-duplication and duplicate reports.

``first_per_key`` keeps one row per key by an explicit order.  It is one
aggregation of ``min(struct(priority..., row...))``: Spark combines it on the
map side, so a key holding a large share of the rows is reduced before the
shuffle and no task has to sort a whole key group (a window would).  Struct
comparison is field by field with NULLs first, which is the tie-break order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_date_first(c: str) -> Column:
    """Priority field for "greatest date first, NULL last" inside an ascending ``min``."""
    return F.struct(F.col(c).isNull().alias("_null"), (-F.unix_date(F.col(c))).alias("_neg"))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[Column] = (),
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the least by ``priority`` and then by ``tie_columns`` (NULLs first).

    ``tie_columns`` defaults to all columns in table order, which makes the
    choice deterministic even among rows that differ only in late columns.
    """
    cols = list(df.columns)
    ties = list(tie_columns) if tie_columns is not None else cols
    ordered = F.struct(
        *[p.alias(f"_p{i}") for i, p in enumerate(priority)],
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(ties)],
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(cols)],
    )
    picked = df.groupBy(*keys).agg(F.min(ordered).alias("_pick"))
    return picked.select(*[F.col(f"_pick._r{i}").alias(c) for i, c in enumerate(cols)])


def latest_per_key_by_date(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """One row per key with the greatest ``date_col`` (NULL lowest); ties keep the least row."""
    return first_per_key(df, keys, [greatest_date_first(date_col)])


def duplicate_keys(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Keys held by more than one row: ``n_rows`` and ``n_distinct`` (distinct whole rows).

    Exact copies are merged first (one partially aggregated pass), so the
    second aggregation only sees distinct rows.  ``extra`` aggregates run over
    those distinct rows.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = copies.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        *extra,
    )
    return out.where(F.col("n_rows") > 1)
