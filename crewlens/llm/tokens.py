"""Exact token counts by byte-pair merging, without producing the tokens.

A word starts as one symbol per byte.  A heap holds the adjacent pairs that
can merge, and a linked list the symbols that are left.  The pair of lowest
rank merges first, the leftmost of equal ones before the others.  The count is
the number of initial symbols less the number of merges.

Words repeat, so each task remembers the counts of the words it has seen.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import utf8
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

REMEMBERED = 1_000_000  # words kept per task; beyond it, the memory starts anew
# Unicode white space, which the splitting patterns of tokenizer files call \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class MergeTable:
    """Merge ranks and text rules of a lower-casing byte-pair vocabulary with word ends.

    ``path`` is a tokenizer file in JSON whose texts are composed (NFC), put
    into lower case, split by a pattern and merged byte by byte.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        end = spec["model"]["end_of_word_suffix"]
        numbers: dict[str, int] = {}
        number = lambda symbol: numbers.setdefault(symbol, len(numbers))
        self.inner = [number(s) for s in byte_symbols()]
        self.last = [number(s + end) for s in byte_symbols()]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((number(left), number(right)), (rank, number(left + right)))
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = split.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]")
        self.special = [token["content"] for token in spec["added_tokens"]]


class WordCounts(dict):
    """Token counts by word (UTF-8, without ASCII white space), worked out on first use."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table, self.pieces = table, {}
        self.find = regex.compile(table.pattern).findall
        self.special = regex.compile("|".join(map(regex.escape, table.special)) or r"(?!)")

    def __missing__(self, word: bytes) -> int:
        text, count = word.decode("utf-8", "replace"), 0
        if "<" in text:
            count, text = len(self.special.findall(text)), self.special.split(text)
        for part in [text] if isinstance(text, str) else text:
            # Letter by letter: the form of a sigma does not depend on its place in the word.
            lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for piece in self.find(lower):
                known = self.pieces.get(piece)
                if known is None:
                    known = self.pieces[piece] = self.merged_length(piece.encode())
                count += known
        if len(self) >= REMEMBERED:
            self.clear()
            self.pieces.clear()
        self[word] = count
        return count

    def merged_length(self, piece: bytes) -> int:
        merges, inner = self.table.merges, self.table.inner
        symbols = [inner[b] for b in piece[:-1]]
        symbols.append(self.table.last[piece[-1]])
        size = left = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            merge = merges.get((symbols[i], symbols[i + 1]))
            if merge:
                heap.append((merge[0], i, merge[1]))
        heapify(heap)
        while heap:
            rank, i, merged = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= size or merges.get((symbols[i], symbols[j])) != (rank, merged):
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = merged, -1
            left -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                merge = merges.get((merged, symbols[k]))
                if merge:
                    heappush(heap, (merge[0], i, merge[1]))
            h = before[i]
            if h >= 0:
                merge = merges.get((symbols[h], merged))
                if merge:
                    heappush(heap, (merge[0], h, merge[1]))
        return left


def _count_batches(batches, shared):
    counts = WordCounts(shared.value)
    for batch in batches:
        if batch.num_rows:
            texts = utf8(batch.column(1))
            tokens = [sum(map(counts.__getitem__, text.split())) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, texts)), pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty, with 0
    tokens.  ``tokenizer_path`` is read where the job is started.  No begin or
    end tokens are counted, but the vocabulary's special strings count as one
    token where a text contains them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MergeTable(tokenizer_path))
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_count_batches, shared=shared), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the lower-casing 49k vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, base_dir, "documents"), path)


ship_with_tasks(__name__)
