"""Benchmark passages in training documents, found with suffix arrays.

Each batch of training documents is a shard with its own suffix array: the
positions of its words in the order of the words that follow.  Every suffix of
every benchmark item is looked up in each shard by binary search.  A suffix
matches where the next ``window`` words agree; overlapping matches join into
the longest verbatim stretch, reported with its place in the document.

A match holds benchmark words only, so the array leaves out positions where a
word unknown to the benchmark comes before the shortest window ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import map_batches, utf8
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

# Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
BLOCK_BYTES = 64 << 20  # benchmark text held by a task at a time
FOUND = "starts array<int>, ends array<int>, items array<string>, n_words int"


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TestItems:
    """The benchmark's windows, encoded for binary search in a suffix array."""

    __test__ = False

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        lengths, codes, owners = [], [], []
        self.names = [name for name, _ in items]
        for owner, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                codes.append(ids[start : start + length] + [0] * (window - length))
                lengths.append(length)
                owners.append(owner)
        self.owners, self.lengths = np.array(owners, np.int64), np.array(lengths, np.int64)
        self.codes = np.array(codes, ">u4").reshape(-1, window)
        self.shortest = int(self.lengths.min()) if owners else 0


def _as_keys(codes: np.ndarray) -> np.ndarray:
    """Rows of big-endian word ids as byte strings, whose order is the order of the ids."""
    return np.ascontiguousarray(codes).view(f"S{codes.shape[1] * 4}").ravel()


def find_items(texts: list[bytes], test: TestItems) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each text: starts and ends of the verbatim stretches (in words), matched item numbers, word count."""
    known, counts = [], np.zeros(len(texts), np.int64)
    get = test.vocabulary.get
    for row, text in enumerate(texts):
        words = text.translate(WORD_BYTES).split()
        counts[row] = len(words)
        known.append(np.fromiter((get(w, 0) for w in words), np.uint32, len(words)))
        known.append(np.zeros(1, np.uint32))  # no match runs into the next document
    ids = np.concatenate([*known, np.zeros(test.window, np.uint32)])
    firsts = np.cumsum(counts + 1) - counts - 1
    nothing = np.zeros(0, np.int64)
    if not len(test.owners):
        return [(nothing, nothing, nothing, int(n)) for n in counts]

    # The suffix array, ordered by the next `window` words.
    unknown = np.flatnonzero(ids == 0)
    room = unknown[np.searchsorted(unknown, np.arange(len(ids)))] - np.arange(len(ids))
    suffixes = np.flatnonzero(room >= test.shortest)
    keys = _as_keys(ids[suffixes[:, None] + np.arange(test.window)].astype(">u4"))
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]

    # Binary search of every item suffix; a short item matches any continuation.
    upper = test.codes.copy()
    upper[np.arange(test.window) >= test.lengths[:, None]] = 0xFFFFFFFF
    low = np.searchsorted(keys, _as_keys(test.codes), "left")
    high = np.searchsorted(keys, _as_keys(upper), "right")
    hits = high - low
    which = np.repeat(np.arange(len(hits)), hits)
    at = suffixes[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]

    # Join overlapping matches, then deal them out to their documents.
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + test.lengths[which], -1)
    covered = np.cumsum(change) > 0
    edges = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    span_row = np.searchsorted(firsts, starts, "right") - 1
    hit_row = np.searchsorted(firsts, at, "right") - 1
    seen = np.unique(hit_row * len(test.names) + test.owners[which])
    seen_row, seen_item = seen // len(test.names), seen % len(test.names)
    rows = np.arange(len(texts) + 1)
    span_cut, seen_cut = np.searchsorted(span_row, rows), np.searchsorted(seen_row, rows)
    return [
        (starts[span_cut[r] : span_cut[r + 1]] - firsts[r], ends[span_cut[r] : span_cut[r + 1]] - firsts[r],
         seen_item[seen_cut[r] : seen_cut[r + 1]], int(counts[r]))
        for r in range(len(texts))
    ]


def _search_batch(batch: pa.RecordBatch, test) -> pa.RecordBatch:
    """Append the columns of FOUND, or add to those that an earlier block left."""
    test = test.value
    names = batch.schema.names
    found = find_items(utf8(batch.column(names.index("text"))), test)
    starts = [s.tolist() for s, _, _, _ in found]
    ends = [e.tolist() for _, e, _, _ in found]
    items = [[test.names[i] for i in owners] for _, _, owners, _ in found]
    if "starts" in names:
        for row, earlier in enumerate(batch.select(["starts", "ends", "items"]).to_pylist()):
            if earlier["items"]:
                spans = sorted(zip(earlier["starts"] + starts[row], earlier["ends"] + ends[row], strict=True))
                joined: list[list[int]] = []
                for start, end in spans:
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(end, joined[-1][1])
                    else:
                        joined.append([start, end])
                starts[row], ends[row] = [s for s, _ in joined], [e for _, e in joined]
                items[row] = earlier["items"] + items[row]
        batch = batch.select([n for n in names if n not in ("starts", "ends", "items", "n_words")])
    columns = [pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32())),
               pa.array(items, pa.list_(pa.string())), pa.array([n for *_, n in found], pa.int32())]
    return pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                      names=[*batch.schema.names, "starts", "ends", "items", "n_words"])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of at most ``block_bytes`` of text (or one item)."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        text = bytes(row["text"] or b"")
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["item_id"] or "", text))
        size += len(text)
    yield block


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim benchmark stretches in each document.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        benchmark: ``item_id`` and ``text``.  It is searched in blocks of
            ``block_bytes``, so a benchmark of any size fits into the tasks.
        window: words that must agree; a shorter item must occur as a whole.

    Returns ``doc_id``, ``starts`` and ``ends`` (word positions of each
    stretch, end exclusive), ``items`` (ids of the matched items) and
    ``n_words``.  A null text has no words, an item without words never
    matches, and repeated documents or items are each treated alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    context = docs.sparkSession.sparkContext
    for block in _blocks(benchmark, block_bytes):
        shared = context.broadcast(TestItems(block, window))
        docs = map_batches(docs, partial(_search_batch, test=shared), f"doc_id long, text string, {FOUND}")
    return docs.drop("text")


def _drop_batch(batch: pa.RecordBatch, tests) -> pa.RecordBatch:
    texts = utf8(batch.column(batch.schema.names.index("text")))
    clean = np.ones(len(texts), bool)
    for test in tests:
        clean &= [not len(starts) for starts, *_ in find_items(texts, test.value)]
    return batch.filter(pa.array(clean))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (all columns) without the documents that hold a benchmark window."""
    context = docs.sparkSession.sparkContext
    tests = [context.broadcast(TestItems(block, window)) for block in _blocks(benchmark, block_bytes)]
    return docs.mapInArrow(partial(_drop_batches, tests=tests), docs.schema)


def _drop_batches(batches, tests):
    for batch in batches:
        if batch.num_rows:
            yield _drop_batch(batch, tests)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark windows, matched items and whether any matched."""
    covered = F.aggregate(F.zip_with("starts", "ends", lambda s, e: (e - s).cast("long")), F.lit(0).cast("long"),
                          lambda total, n: total + n)
    items = F.array_sort(F.array_distinct("items"))
    return find_matches(docs, benchmark, window).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )


def run_contamination_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contamination_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


ship_with_tasks(__name__)
