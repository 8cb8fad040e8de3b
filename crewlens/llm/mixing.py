"""Mix sources to target weights with pivotal dependent rounding.

Reaching a source's target means taking its documents a fractional number of
times, such as 1.4.  Each document gets the whole part for sure, and the
fraction is a probability of one more copy.  Rounding pairs two documents and
moves words of probability from one to the other, in a random direction that
keeps both expectations, until one of them is settled at 0 or 1.  The total of
each source therefore stays at its target, but for the last document.

Groups of documents round first.  Each leaves at most one unsettled document,
and these meet in the next level of a reduction tree, until one is left per
source.  That one is settled by its own probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.llm.common import WORD, broadcast_if_small, settle, unit_interval
from crewlens.sources.tables import read_table

GROUP = 64  # documents that one tree node rounds
BUCKET = 16_384  # documents that are ordered together, on average
MAX_COPIES = 3


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from a table of ``source`` and ``size``.

    Sources in order of their names (null last) weigh 1, 2, 3, 1, 2, 3, ...
    and share the words of the whole table.  No target exceeds ``max_copies``
    times its source's size; the excess goes to the other sources by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = by_source.withColumn("weight", place % 3 + 1).withColumn("limit", F.col("source_size") * max_copies)
    # Sources reach their limits in the order of limit / weight.  With those
    # before it at their limits, the level is what each unit of weight gets.
    full = F.col("limit") / F.col("weight")
    order = Window.orderBy(full, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spent, weight_spent = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("limit", "weight"))
    level = (F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - weight_spent)
    levels = weighed.withColumns({"position": F.row_number().over(order), "level": level})
    reached = F.min(F.when(F.col("level") <= full, F.struct("position", "level"))).over(everything)["level"]
    # Exact division may leave the last level a rounding error above its limit; then all are at their limits.
    return levels.withColumn("reached", reached).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(F.col("reached") * F.col("weight"), "limit")).alias("target"))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def _pair(state: Column, item: Column, seed: int) -> Column:
    """Settle one of two documents by moving words of probability between them."""
    held = state["open"]
    room_held, room_item = held["size"] * (1 - held["p"]), item["size"] * (1 - item["p"])
    has_held, has_item = held["size"] * held["p"], item["size"] * item["p"]
    draw = unit_interval(F.lit(seed), held["doc_id"], item["doc_id"], held["size"], item["size"])

    def settled(document: Column, more: Column) -> Column:
        return F.array(F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"), more.alias("more")))

    def opened(document: Column, change: Column) -> Column:
        return F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"),
                        (document["p"] + change / document["size"]).alias("p"))

    def outcome(move: Column) -> Column:
        words = move["words"]
        # Towards the held document: it becomes certain, or the other one is out.  Otherwise the reverse.
        held_settles = F.when(move["to_held"], room_held <= has_item).otherwise(has_held <= room_item)
        return F.when(
            held_settles,
            F.struct(opened(item, F.when(move["to_held"], -words).otherwise(words)).alias("open"),
                     F.concat(state["done"], settled(held, move["to_held"])).alias("done")),
        ).otherwise(
            F.struct(opened(held, F.when(move["to_held"], words).otherwise(-words)).alias("open"),
                     F.concat(state["done"], settled(item, ~move["to_held"])).alias("done")))

    def directed(ways: Column) -> Column:
        to_held = draw * (ways["up"] + ways["down"]) < ways["down"]
        return _let(F.struct(to_held.alias("to_held"), F.when(to_held, ways["up"]).otherwise(ways["down"]).alias("words")),
                    outcome)

    ways = F.struct(F.least(room_held, has_item).alias("up"), F.least(has_held, room_item).alias("down"))
    return _let(ways, directed)


def _round_groups(items: DataFrame, level: int, seed: int) -> DataFrame:
    """One level of the tree: ``source``, the settled documents ``done`` and the ``open`` one of each group."""
    buckets = max(1, items.count() // BUCKET)
    order = Window.partitionBy("source", "bucket").orderBy("size", F.xxhash64("doc_id"), "doc_id")
    grouped = (
        items.withColumn("bucket", F.pmod(F.xxhash64(F.lit(level), "doc_id", "size"), F.lit(buckets)))
        .withColumn("group", F.floor((F.row_number().over(order) - 1) / GROUP))
        .groupBy("source", "bucket", "group")
        .agg(F.array_sort(F.collect_list(F.struct("size", "doc_id", "p"))).alias("items"))
    )
    first = F.col("items")[0]
    start = F.struct(
        F.struct(first["doc_id"].alias("doc_id"), first["size"].alias("size"), first["p"].alias("p")).alias("open"),
        F.array().cast("array<struct<doc_id:bigint,size:bigint,more:boolean>>").alias("done"))
    rest = F.slice("items", 2, GROUP)
    rounded = F.aggregate(rest, start, lambda state, item: _pair(state, item, seed))
    return settle(grouped.select("source", rounded.alias("state")).select("source", "state.*"))


def round_fractions(items: DataFrame, seed: int = 0) -> DataFrame:
    """Settle every document's probability ``p`` of one more copy.

    ``items`` has ``source``, ``doc_id``, ``size`` above 0 and ``p``.  Returns
    ``source``, ``doc_id``, ``size`` and ``more``.  Per source, the words of the
    documents with ``more`` differ from the sum of size * p by less than one document.
    """
    settled, level = [], 0
    while True:
        rounded = _round_groups(items, level, seed)
        settled.append(rounded.select("source", F.explode("done").alias("row")).select("source", "row.*"))
        items = rounded.select("source", "open.*")
        if rounded.groupBy("source").count().where("count > 1").isEmpty():
            break
        level += 1
    last = items.select("source", "doc_id", "size",
                        (unit_interval(F.lit(seed + 1), "source", "doc_id") < F.col("p")).alias("more"))
    for part in settled:
        last = last.unionByName(part)
    return last


def mix_sources(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (of its source), ``taken``
    (words, repeats counted) and ``copies``.  Texts that are null or without
    words take part in no rounding and are taken once.  Repeated rows are
    rounded one by one.  The same rows and seed give the same mix.
    """
    sized = settle(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = broadcast_if_small(source_targets(sized, max_copies))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    per_source = targets.select(F.col("source").alias("of_source"), "source_size", "target",
                                F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("p"))
    worded = sized.where("size > 0")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    items = worded.join(per_source, same_source).select("source", "doc_id", "size", "p")
    rounded = round_fractions(items, seed).unionByName(
        sized.where("size = 0").select("source", "doc_id", "size", F.lit(False).alias("more")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.col("more").cast("int"))
    return rounded.join(per_source, same_source).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def repeat_to_targets(docs: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, 0 to ``max_copies`` times.

    Rows that share an id are all taken as often as the most-taken of them.
    """
    copies = mix_sources(docs, max_copies, seed).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col("doc_id").alias("own_id"), F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies.where("copies > 0"), F.col("own_id").eqNullSafe(F.col("mixed_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table."""
    return mix_sources(read_table(spark, base_dir, "documents"))
