"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Shards own many places (virtual nodes) on a ring of cells, and a row belongs
to the first node at or after the cell of its id.  Each node has room for its
share of its shard's capacity.  Rows beyond it continue clockwise to the next
node with room, so all shards fill evenly, while most rows stay with their own
node when shards are added.

Which rows overflow, and where to, follows from running sums over the counts
per cell.  So the ring is settled on a small table, and each row only needs its
position within its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.llm.common import settle
from crewlens.sources.tables import read_table

CELLS_PER_NODE = 8
PARTS = 8  # parts of a cell, so that rows that share an id spread over tasks
BLOCKS = 4096


def ring_bits(shards: int, nodes: int) -> int:
    """The ring has 2**bits cells; a finer ring splits cells and moves no place."""
    return (shards * nodes * CELLS_PER_NODE - 1).bit_length()


def _cell(bits: int, *columns) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def _ring(spark: SparkSession, shards: int, nodes: int) -> DataFrame:
    """``cell``, and the ``node`` (numbered clockwise) and ``shard`` that own it."""
    bits = ring_bits(shards, nodes)
    cells = 1 << bits
    # Fixed by the number of shards, whatever the data.
    places = spark.range(shards * nodes, numPartitions=1).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        _cell(bits, F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)).alias("cell"),
    ).groupBy("cell").agg(F.min("shard").alias("shard"))
    clockwise = Window.orderBy("cell")
    owned = places.select(
        "shard", F.row_number().over(clockwise).alias("node"), F.col("cell").alias("last"),
        F.lag("cell", 1).over(clockwise).alias("before"), F.max("cell").over(Window.partitionBy()).alias("top"),
    )
    own = F.sequence(F.coalesce(F.col("before") + 1, F.lit(0)), "last")
    # Cells after the last node belong to the first one.
    rest = F.when((F.col("node") == 1) & (F.col("top") < cells - 1), F.sequence(F.col("top") + 1, F.lit(cells - 1)))
    cell = F.explode(F.concat(own, F.coalesce(rest, F.array().cast("array<bigint>"))))
    return owned.select("node", "shard", cell.alias("cell"))


def _settle_loads(ring: DataFrame, counts: DataFrame, shards: int, slack: float) -> DataFrame:
    """Node table: load, room, overflow and who takes it, as running sums around the ring."""
    loads = ring.join(counts.groupBy("cell").agg(F.sum("rows").alias("rows")), "cell", "left").groupBy("node", "shard").agg(
        F.count("*").alias("cells"), F.coalesce(F.sum("rows"), F.lit(0)).alias("load"))
    everything, clockwise = Window.partitionBy(), Window.orderBy("node")
    up_to, in_shard = clockwise.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("shard").orderBy("node")
    onwards = clockwise.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("load").over(everything)
    even = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    capacity = F.greatest(even, F.ceil(total * (1 + slack) / shards)) if slack else even
    loads = loads.withColumns({
        "capacity": capacity,
        "cells_up_to": F.sum("cells").over(in_shard),
        "shard_cells": F.sum("cells").over(Window.partitionBy("shard")),
    })
    share_up_to = F.expr("capacity * cells_up_to div shard_cells")
    share_before = F.expr("capacity * (cells_up_to - cells) div shard_cells")
    loads = loads.withColumn("room", share_up_to - share_before)
    loads = loads.withColumns({"balance": F.sum(F.col("load") - F.col("room")).over(up_to),
                               "final": F.sum(F.col("load") - F.col("room")).over(everything)})
    # Rows that pass a node: the surplus gathered since the last place where none was left.
    lowest = F.least(F.lit(0), F.min("balance").over(up_to), F.min("balance").over(onwards) - F.col("final"))
    loads = loads.withColumn("passing", F.col("balance") - lowest)
    loads = loads.withColumns({
        "stay": F.least("load", "room"),
        "overflow": F.greatest(F.col("load") - F.col("room"), F.lit(0)),
        "wrapped": F.max(F.struct("node", "passing")).over(everything)["passing"],
    })
    loads = loads.withColumn(
        "taken", F.coalesce(F.lag("passing", 1).over(clockwise), "wrapped") + F.col("overflow") - F.col("passing"))
    held = F.col("stay") + F.col("taken")
    return loads.select(
        "node", "shard", "stay", "taken", "wrapped",
        (F.sum("overflow").over(up_to) - F.col("overflow")).alias("overflow_before"),
        F.sum("overflow").over(everything).alias("overflow_total"),
        (F.sum("taken").over(up_to) - F.col("taken")).alias("taken_before"),
        (F.sum(held).over(in_shard) - held).alias("first_slot"),
    )


def assign_shards(rows: DataFrame, key: str, spread: list[str], shards: int = 8, nodes: int = 64,
                  slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; slots number the rows of a shard from 0 without gaps.

    Args:
        rows: any table without columns named ``shard`` or ``slot``; those are replaced.
        key: column that places a row on the ring.  Nulls share one place.
        spread: columns that order rows with equal keys and spread them over tasks.
            Rows equal in all of them are interchangeable.
        shards, nodes: number of shards, and of virtual nodes for each.
        slack: spare room per shard.  0 makes row counts differ by one at most;
            more room moves fewer rows when shards are added.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(
        F.struct(*names).alias("row"),
        _cell(ring_bits(shards, nodes), key).alias("cell"),
        F.pmod(F.xxhash64(*spread), F.lit(PARTS)).alias("part"),
        F.struct(key, *spread).alias("place"),
    )
    counts = settle(placed.groupBy("cell", "part").agg(F.count("*").alias("rows")))  # bounded by the ring
    ring = settle(_ring(spark, shards, nodes))
    loads = settle(_settle_loads(ring, counts, shards, slack))
    along = Window.partitionBy("node").orderBy("cell", "part")
    groups = counts.join(F.broadcast(ring), "cell").withColumn("rank_before", F.sum("rows").over(along) - F.col("rows"))
    groups = groups.select("cell", "part", "node", "rank_before").join(F.broadcast(loads), "node")

    in_cell = F.row_number().over(Window.partitionBy("cell", "part").orderBy("place"))
    ranked = placed.withColumn("rank", in_cell - 1).join(F.broadcast(settle(groups)), ["cell", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("rank_before"))
    beyond = F.col("rank") - F.col("stay")
    turn = F.when(beyond >= 0, F.pmod(F.col("overflow_before") + beyond + F.col("wrapped"), F.col("overflow_total")))
    width = F.floor(F.col("overflow_total") / BLOCKS) + 1
    ranked = ranked.withColumn("turn", turn).withColumn("block", F.floor(F.col("turn") / width))

    # Nodes that take overflow, once for each block of turns that they meet.
    last_turn = F.col("taken_before") + F.col("taken") - 1
    takers = loads.where("taken > 0").select(
        F.explode(F.sequence(F.floor(F.col("taken_before") / width), F.floor(last_turn / width))).alias("block"),
        F.col("shard").alias("taker"), F.col("taken_before").alias("from_turn"), last_turn.alias("to_turn"),
        (F.col("first_slot") + F.col("stay")).alias("taker_slot"),
    )
    met = (ranked["block"] == takers["block"]) & F.col("turn").between(F.col("from_turn"), F.col("to_turn"))
    slot = F.when(F.col("turn").isNull(), F.col("first_slot") + F.col("rank"))
    return ranked.join(F.broadcast(takers), met, "left").select(
        *(F.col("row")[name].alias(name) for name in names),
        F.coalesce("taker", "shard").alias("shard"),
        F.coalesce(slot, F.col("taker_slot") + F.col("turn") - F.col("from_turn")).alias("slot"),
    )


def shard_manifest(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Size, text checksum, shard and slot of every document; shards hold equal numbers of rows.

    ``size`` is the UTF-8 length plus 1, and 1 for a null text, whose checksum
    is null.  Repeated rows are placed one by one.
    """
    slim = settle(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    ))
    return assign_shards(slim, "doc_id", ["text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with all columns, plus the ``shard`` and ``slot`` of each row."""
    return assign_shards(docs, "doc_id", ["text"], shards)


def run_shard_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place the whole ``documents`` table into eight shards."""
    return shard_manifest(read_table(spark, base_dir, "documents"))
