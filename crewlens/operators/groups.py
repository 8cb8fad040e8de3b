"""Groups of ids that share a value, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.session import shared_dir


def groups_by_shared_values(members: DataFrame) -> DataFrame:
    """``id`` and ``group_id`` (the least id of its group) for every id of ``members``.

    ``members`` has a long ``id`` and any other columns, together a value
    that the id holds; ids with an equal value belong to one group.  Ids never
    meet in pairs: each pass tells every value the least group among its
    holders, and every group the least one among its values.  A group that
    finds a lesser one joins it as a whole, along with all that join itself,
    so a long chain of ids comes together in few passes.

    All steps are aggregations that combine on the map side and plain joins,
    which adaptive execution splits when many ids hold one value.
    """
    shared_dir(members.sparkSession)
    value = [c for c in members.columns if c != "id"]
    held = members.distinct().checkpoint()
    labels = held.select("id", F.col("id").alias("group_id")).distinct().checkpoint()
    while True:
        least = held.join(labels, "id").groupBy(*value).agg(F.min("group_id").alias("_met"))
        met = held.join(least, value).groupBy("id").agg(F.min("_met").alias("_met"))
        moves = labels.join(met, "id").groupBy("group_id").agg(F.min("_met").alias("to")).where("to < group_id").checkpoint()
        if moves.isEmpty():
            return labels
        target = F.coalesce("to", "group_id").alias("group_id")
        labels = labels.join(_last_stops(moves), "group_id", "left").select("id", target).checkpoint()


def _last_stops(moves: DataFrame) -> DataFrame:
    """``moves`` (``group_id``, lesser ``to``) with each group sent to where the groups it follows end up."""
    while True:
        onward = moves.select(F.col("group_id").alias("to"), F.col("to").alias("_next"))
        longer = moves.join(onward, "to", "left").select(
            "group_id", F.coalesce("_next", "to").alias("to"), F.col("_next").isNotNull().alias("_went")).checkpoint()
        moves = longer.drop("_went")
        if longer.where("_went").isEmpty():
            return moves
