"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A document's fingerprint has 64 bits.  Each word shingle is hashed, and a bit
of the fingerprint is set when more than half of the hashes have it.  Texts
that differ in few words get fingerprints that differ in few bits.

The self-join walks a binary trie of the distinct fingerprints with itself.  A
pair of trie nodes carries the number of bits in which their prefixes differ,
and is dropped as soon as that number exceeds the allowed distance.  The top of
the trie comes from counts per 16-bit prefix; each pair of subtrees that
survives there is a task, which walks on below.  A task reports a spanning
forest of the links it finds instead of all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import map_batches, settle, utf8
from crewlens.llm.components import connected_components, merge_labels
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

BITS = 64
HASH_SEED = 42
TOP_BITS = 16  # prefix length of the counts that shape the tasks
CHUNK = 1 << 20  # node pairs handled at a time inside a task


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text, A-Z in lower case; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        count = len(words) - shingle_words + 1
    else:
        shingles, count = [b" ".join(words)], 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        block = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    prints = np.array([fingerprint(text, shingle_words) for text in utf8(batch.column(1))], np.uint64)
    return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(prints.view(np.int64))],
                                      names=["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row."""
    return map_batches(docs.select("doc_id", "text"), partial(_fingerprint_batch, shingle_words=shingle_words),
                       "doc_id long, fingerprint long")


def _top_nodes(counts: list[dict[int, int]], node_rows: int, min_depth: int) -> list[tuple[int, int]]:
    """Trie nodes (depth, prefix) that cover all prefixes, each with at most ``node_rows`` rows if it can be split."""
    nodes, waiting = [], [(0, 0)]
    while waiting:
        depth, prefix = waiting.pop()
        rows = counts[depth].get(prefix, 0)
        if not rows:
            continue
        if depth < min_depth or (depth < TOP_BITS and rows > node_rows):
            waiting += [(depth + 1, 2 * prefix), (depth + 1, 2 * prefix + 1)]
        else:
            nodes.append((depth, prefix))
    return sorted(nodes, key=lambda node: node[1] << (TOP_BITS - node[0]))


class Trie:
    """Binary trie over sorted distinct fingerprints, as child positions per level."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        starts = np.zeros(1 if len(prints) else 0, np.int64)
        self.starts, self.sizes, self.children = [starts], [np.diff(np.append(starts, len(prints)))], []
        for depth in range(1, BITS + 1):
            prefixes = prints >> np.uint64(BITS - depth)
            first = np.ones(len(prints), bool)
            first[1:] = prefixes[1:] != prefixes[:-1]
            starts = np.flatnonzero(first)
            children = np.full((2, len(self.starts[-1])), -1, np.int32)
            parents = np.searchsorted(self.starts[-1], starts, "right") - 1
            children[(prefixes[starts] & np.uint64(1)).astype(np.int64), parents] = np.arange(len(starts))
            self.children.append(children)
            self.starts.append(starts)
            self.sizes.append(np.diff(np.append(starts, len(prints))))
            if len(starts) == len(prints):  # all leaves
                break


def _close_rows(left: Trie, right: Trie, depth: int, i: np.ndarray, j: np.ndarray, same: bool, distance: int):
    """Row pairs below the node pairs (i, j) that lie within ``distance``."""
    sizes_j = right.sizes[depth][j]
    sizes = left.sizes[depth][i] * sizes_j
    pair = np.repeat(np.arange(len(i)), sizes)
    within = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    a = left.starts[depth][i][pair] + within // sizes_j[pair]
    b = right.starts[depth][j][pair] + within % sizes_j[pair]
    near = np.bitwise_count(left.prints[a] ^ right.prints[b]) <= distance
    if same:
        near &= a < b
    return a[near], b[near]


def close_pairs(left: Trie, right: Trie, distance: int):
    """Yield arrays of row pairs whose fingerprints differ in at most ``distance`` bits.

    Walks node pairs depth first in chunks, so memory stays bounded.  With the
    same trie on both sides, each pair is yielded once.
    """
    same = left is right
    if not len(left.prints) or not len(right.prints):
        return
    stack = [(0, np.zeros(1, np.int32), np.zeros(1, np.int32), np.zeros(1, np.int8))]
    while stack:
        depth, i, j, differ = stack.pop()
        if len(i) > CHUNK:
            half = len(i) // 2
            stack += [(depth, i[:half], j[:half], differ[:half]), (depth, i[half:], j[half:], differ[half:])]
            continue
        small = left.sizes[depth][i] * right.sizes[depth][j] <= 4
        if depth == min(len(left.children), len(right.children)):
            small[:] = True
        if small.any():
            yield _close_rows(left, right, depth, i[small], j[small], same, distance)
            i, j, differ = i[~small], j[~small], differ[~small]
        if not len(i):
            continue
        below_i, below_j = left.children[depth][:, i], right.children[depth][:, j]
        steps = []
        for bit_i in (0, 1):
            for bit_j in (0, 1):
                a, b, bits = below_i[bit_i], below_j[bit_j], differ + np.int8(bit_i != bit_j)
                alive = (a >= 0) & (b >= 0) & (bits <= distance)
                if same:
                    alive &= a <= b
                steps.append((a[alive], b[alive], bits[alive]))
        stack.append((depth + 1, *(np.concatenate(part) for part in zip(*steps, strict=True))))


def _link_group(group: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Spanning forest of the links between the two subtrees of one task."""
    prints = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
    ids, side = group["doc_id"].to_numpy(np.int64), group["side"].to_numpy()
    parts, tries = [], []
    for which in np.unique(side):
        rows = np.flatnonzero(side == which)
        rows = rows[np.argsort(prints[rows])]
        parts.append(rows)
        tries.append(Trie(prints[rows]))
    by_id = np.argsort(ids)  # labels are positions in id order, so the smallest id names a group
    place = np.empty_like(by_id)
    place[by_id] = np.arange(len(ids))
    labels = np.arange(len(ids))
    for a, b in close_pairs(tries[0], tries[-1], distance):
        if len(a):
            labels = merge_labels(labels, place[parts[0][a]], place[parts[-1][b]])
    child = np.flatnonzero(labels != np.arange(len(labels)))
    return pd.DataFrame({"child": ids[by_id[child]], "parent": ids[by_id[labels[child]]]})


def near_links(prints: DataFrame, distance: int, node_rows: int = 500_000, min_depth: int = 3) -> DataFrame:
    """Links between distinct fingerprints at most ``distance`` bits apart, as a spanning forest per task.

    ``prints`` has distinct ``fingerprint`` and a ``doc_id`` naming each.
    ``node_rows`` bounds the rows of a subtree, and so the memory of a task;
    the tries start at ``min_depth`` bits, so that there is work for many tasks.
    """
    spark = prints.sparkSession
    top = F.shiftrightunsigned("fingerprint", BITS - TOP_BITS).cast("int")
    by_prefix = {row["top"]: row["count"] for row in prints.groupBy(top.alias("top")).count().collect()}
    counts: list[dict[int, int]] = []
    for depth in range(TOP_BITS + 1):
        level: dict[int, int] = {}
        for prefix, n in by_prefix.items():
            key = prefix >> (TOP_BITS - depth)
            level[key] = level.get(key, 0) + n
        counts.append(level)
    nodes = _top_nodes(counts, node_rows, min_depth)
    tasks = []
    for i, (depth_i, prefix_i) in enumerate(nodes):
        for j, (depth_j, prefix_j) in enumerate(nodes[i:], i):
            depth = min(depth_i, depth_j)
            if ((prefix_i >> (depth_i - depth)) ^ (prefix_j >> (depth_j - depth))).bit_count() <= distance:
                task = len(tasks)
                tasks.append([(i, task, 0)] if i == j else [(i, task, 0), (j, task, 1)])
    owner = [(p, i) for i, (depth, prefix) in enumerate(nodes) for p in by_prefix if p >> (TOP_BITS - depth) == prefix]
    node_of = spark.createDataFrame(owner, "top int, node int")
    task_of = spark.createDataFrame([row for task in tasks for row in task], "node int, task int, side int")
    dealt = (
        prints.withColumn("top", top)
        .join(F.broadcast(node_of), "top")  # at most 65,536 prefixes
        .join(F.broadcast(task_of), "node")  # pairs of nodes, whose number node_rows keeps small
        .select("task", "side", "fingerprint", "doc_id")
    )
    return dealt.groupBy("task").applyInPandas(partial(_link_group, distance=distance), "child long, parent long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and duplicate group of every document.

    Args:
        docs: rows with ``doc_id`` and ``text``; other columns are ignored.
        shingle_words: words per shingle; a shorter text is one shingle.
        distance: greatest number of differing bits of linked fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id reachable over links, the row's own included.  Null and
    wordless texts have fingerprint 0 and link like any other.  Rows that
    repeat an id are one document when their texts agree.  A row without an id
    has no component and links nothing.  An empty table gives an empty result.
    """
    prints = settle(fingerprints(docs, shingle_words))
    distinct = settle(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = connected_components(near_links(distinct, distance))
    named = settle(
        distinct.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller id."""
    extra = near_duplicates(docs, shingle_words, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


ship_with_tasks(__name__)
