"""Exact global row positions and position-based quantile bands.

An unpartitioned window (``row_number() OVER (ORDER BY ...)``) runs in one
task.  Instead the rows are range-partitioned on the full sort key (the
sampled boundaries split even a huge run of tied scores, because the key ends
in a unique id), sorted within each partition, and numbered there; each
partition's offset is the row count of the partitions before it.  The numbered
rows are checkpointed once, so the counts and the rows come from the same
materialised partitioning even if a stage is recomputed after an executor
loss.  Only one small row per partition is broadcast.

Rows equal in every column cannot be told apart by any sort key, so for
positions they are first merged into one row with a copy count (on the map
side), numbered with weights, and expanded again afterwards; a row repeated
millions of times is expanded in chunks over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.functions.columns import quantile_band
from crewlens.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    position_col: str = "position",
    count_col: str | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (within each group).

    ``order`` should end in a unique key so positions are reproducible; rows
    equal in every column are interchangeable and take consecutive positions.
    With ``group_cols`` positions restart at 0 in every group, and
    ``count_col`` (if given) holds the group's row count.

    Exact copies are merged first (map-side), so a row repeated very often
    cannot pile up in one range partition; its copies are numbered by
    arithmetic and expanded again in chunks spread over many tasks.
    """
    cols = list(df.columns)
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = collapsed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out, most_copies = _number_partitions(ranged, checkpoint, weight="_copies")

    if group_cols:
        # NULL is a group like any other, so the keys are compared as one null-safe value.
        group = F.struct(*group_cols)
        starts = out.groupBy(group.alias("_group")).agg(
            F.min("_global").alias("_start"), F.sum("_copies").alias("_group_n")
        )
        out = out.join(starts, group.eqNullSafe(F.col("_group")), "inner").withColumn("_first", F.col("_global") - F.col("_start"))
        out = _expand_copies(out, "_first", position_col, most_copies)
        if count_col:
            out = out.withColumn(count_col, F.col("_group_n"))
        return out.select(*cols, position_col, *([count_col] if count_col else []))

    out = _expand_copies(out, "_global", position_col, most_copies)
    if count_col:
        out = out.withColumn(count_col, F.col("_total"))
    return out.select(*cols, position_col, *([count_col] if count_col else []))


COPY_CHUNK = 1 << 20  # copies of one row expanded per generated chunk


def _expand_copies(df: DataFrame, first: str, position_col: str, most_copies: int) -> DataFrame:
    """One row per copy, numbered from ``first``.

    When no row has more than ``COPY_CHUNK`` copies this is a narrow explode.
    Otherwise copies are cut into chunks of at most ``COPY_CHUNK`` and the
    chunks of heavily repeated rows are spread over tasks before the copies
    are generated, so no task builds more than one chunk's array at a time.
    """
    if most_copies <= COPY_CHUNK:
        rows = df.withColumn("_j", F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))))
        return rows.withColumn(position_col, F.col(first) + F.col("_j").cast("long"))
    chunks = F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(COPY_CHUNK)).cast("int"))
    split = df.withColumn("_chunk", F.explode(chunks))
    heavy = F.col("_copies") > F.lit(COPY_CHUNK)
    split = split.repartition(F.when(heavy, F.xxhash64(F.col(first), F.col("_chunk"))).otherwise(F.spark_partition_id()))
    size = F.least(F.lit(COPY_CHUNK), F.col("_copies") - F.col("_chunk") * F.lit(COPY_CHUNK))
    rows = split.withColumn("_j", F.explode(F.sequence(F.lit(0), (size - 1).cast("int"))))
    return rows.withColumn(
        position_col, F.col(first) + F.col("_chunk").cast("long") * F.lit(COPY_CHUNK) + F.col("_j").cast("long")
    )


def row_ids(df: DataFrame, name: str = "row_id", start: int = 1, checkpoint: bool = True) -> DataFrame:
    """Number rows ``start .. start + n - 1`` in no particular order, without a global sort."""
    out, _ = _number_partitions(df, checkpoint)
    return out.withColumn(name, F.col("_global") + F.lit(start)).drop("_total", "_global")


def _number_partitions(df: DataFrame, checkpoint: bool, weight: str | None = None):
    """Add ``_global`` (0-based number in partition order) and ``_total`` (row count).

    With ``weight`` each row stands for that many rows: ``_global`` is then
    the number of rows before it, counting weights.  Returns the frame and
    the largest weight (1 without weights).
    """
    tagged = df.withColumn("_row_tag", F.monotonically_increasing_id())
    if checkpoint:
        shared_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)

    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = tagged.withColumn("_part", part).withColumn("_local", local)
    if weight is not None:
        size, heaviest = F.sum(weight), F.max(weight)
    else:
        size, heaviest = F.count(F.lit(1)), F.max(F.lit(1))

    # one small row per partition (its row count): bounded by the partition count
    counts = sorted(
        (r["_part"], r["_n"], r["_max"])
        for r in tagged.groupBy("_part").agg(size.alias("_n"), heaviest.alias("_max")).collect()
    )
    if weight is not None:
        # rows (counting weights) before this one in its partition
        earlier = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    total = sum(n for _, n, _ in counts)
    rows, running = [], 0
    for part, n, _ in counts:
        rows.append((part, running, total))
        running += n
    offsets = df.sparkSession.createDataFrame(rows, "_part long, _offset long, _total long")
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        "_global", F.col("_offset") + F.col("_local")
    )
    most = max((m for _, _, m in counts), default=0) or 0
    return out.drop("_row_tag", "_part", "_local", "_offset"), most


def quantile_rank(
    df: DataFrame,
    order: Sequence[Column],
    k: int = 5,
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
    keep_position: bool = False,
) -> DataFrame:
    """Cut rows into ``k`` bands by their position in ``order`` (band 0 first).

    Tied values can land in different bands, like a quantile cut of sorted
    rows; see ``quantile_band`` for the formula.
    """
    ranked = global_positions(df, order, group_cols, position_col="_pos", count_col="_cnt")
    ranked = ranked.withColumn(rank_col, quantile_band("_pos", "_cnt", k))
    if keep_position:
        ranked = ranked.withColumnRenamed("_pos", "position")
    return ranked.drop("_pos", "_cnt")
