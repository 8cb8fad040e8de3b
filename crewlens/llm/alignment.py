"""How the tokens of two vocabularies correspond, learned from the texts that both encode.

Both tokenizers cut the same bytes.  Where tokens of both end together, the
text falls into groups, and the last tokens of a group are linked.  How often
two ids are linked in the whole corpus tells how well they correspond.

Most groups are one token on either side with the same bytes.  For them an
array, made once from the two vocabularies, gives the second id for every
first id.  Such links need no pairs at all: they are counted in one vector as
long as the vocabulary.  Only links of other groups are shuffled as pairs.

No token of either vocabulary goes on past a single space between words, so
each distinct word of some megabytes of text is cut and grouped once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import broadcast_if_small, settle, utf8
from crewlens.llm.tokens import byte_symbols
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

SPACE_MARK = "▁"  # stands for a space in the pieces of the second vocabulary
CHUNK_BYTES = 4 << 20  # text aligned at a time; a longer text is aligned by itself

_between_words = re.compile(r"(?<=\S) (?=\S)").split


class VocabularyPair:
    """Two tokenizer files, the bytes of their tokens, and the second id with the same bytes for each first id.

    The first is a byte-level vocabulary in JSON, the second a piece model
    with byte fallback.  Ids without a counterpart get -1.
    """

    def __init__(self, first_path: str, second_path: str):
        import sentencepiece

        with open(first_path, "rb") as file:
            self.first_file = file.read()
        with open(second_path, "rb") as file:
            self.second_file = file.read()
        spec = json.loads(self.first_file)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.first_bytes = [b""] * (1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, number in spec["model"]["vocab"].items():
            self.first_bytes[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.second_file)
        self.second_bytes = []
        for number in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(number)
            self.second_bytes.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace(SPACE_MARK, " ").encode())
        # Written backwards, so that the lowest id counts among equal ones; single bytes are the last resort.
        order = sorted(range(len(self.second_bytes)), key=lambda n: (pieces.is_byte(n), n), reverse=True)
        found = {self.second_bytes[n]: n for n in order}
        self.same = np.array([found.get(b, -1) for b in self.first_bytes], np.int64)
        if any(re.search(r"\S ", b.decode("utf-8", "replace")) for b in self.first_bytes + self.second_bytes):
            raise ValueError("a token goes on past the end of a word")


class Ragged:
    """A list of numbers for each word, kept end to end."""

    def __init__(self, values: np.ndarray, owner: np.ndarray, size: int):
        self.values, self.sizes = values, np.bincount(owner, minlength=size)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def per_text(self, words: np.ndarray, kept: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The lists of the kept ``words``, joined for each text; texts begin at ``starts``."""
        sizes = self.sizes[words] * kept
        at = np.repeat(self.starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        offsets = np.append(0, np.cumsum(np.add.reduceat(sizes, starts)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self.values[at]))


class Aligner:
    """Encodes words with both tokenizers and cuts them into groups."""

    def __init__(self, pair: VocabularyPair):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.pair = pair
        self.first = Tokenizer.from_str(pair.first_file.decode())
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pair.second_file)
        self.lengths = [np.array(list(map(len, known)), np.int64) for known in (pair.first_bytes, pair.second_bytes)]
        # Ids as text with the sign that follows: inside a group, and at its end on either side; words end like lines.
        self.size_a, self.size_b = len(pair.first_bytes), len(pair.second_bytes)
        self.written = [f"{n}{sign}" for size, signs in ((self.size_a, ",|"), (self.size_b, ",;\n")) for sign in signs for n in range(size)]

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids on both sides, and which words come back from both as they were; the others get no ids."""
        first = [e.ids for e in self.first.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        second = self.second.encode(words, num_threads=1)
        for i, word in enumerate(words):
            want = b" " + word.encode("utf-8", "replace")
            if not word or not (b"".join(map(self.pair.first_bytes.__getitem__, first[i])) == want
                                == b"".join(map(self.pair.second_bytes.__getitem__, second[i]))):
                first[i], second[i] = [], []
        return first, second, np.array(list(map(bool, first)), bool)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED_SCHEMA`` but the first, for at least one text."""
        parts = [_between_words(text) for text in texts]
        starts = np.cumsum([0, *map(len, parts)])
        encoded = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        words = encoded.indices.to_numpy()
        ids_a, ids_b, usable = self._encode(encoded.dictionary.to_pylist())
        n_words = len(ids_a)
        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))

        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last_a = np.flatnonzero(np.isin(ends_a, ends_b, assume_unique=True))
        last_b = np.searchsorted(ends_b, ends_a[last_a])
        owner = np.repeat(np.arange(n_words), n_a)[last_a]
        equal = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1) & (self.pair.same[a[last_a]] == b[last_b])
        same = Ragged(a[last_a[equal]].astype(np.int32), owner[equal], n_words)
        pairs = Ragged(a[last_a[~equal]] << 32 | b[last_b[~equal]], owner[~equal], n_words)

        # All groups as one text: a token stands behind its side's earlier tokens and the other side's finished ones.
        signs = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((last_a, a), (last_b, b)))
        place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
        place_b = np.arange(len(b)) + last_a[group_b] + 1
        signs[place_a], signs[place_b] = a, b + 2 * self.size_a
        signs[place_a[last_a]] += self.size_a
        signs[place_b[last_b]] += self.size_b
        signs[place_b[np.cumsum(n_b)[usable] - 1]] += self.size_b
        lines = iter("".join(map(self.written.__getitem__, signs.tolist())).split("\n"))
        written = [next(lines) if good else "" for good in usable.tolist()]

        whole = np.logical_and.reduceat(usable[words], starts[:-1])
        kept = np.repeat(whole, np.diff(starts))
        total = lambda per_word: pa.array(np.add.reduceat(per_word[words] * kept, starts[:-1]))
        numbers = words.tolist()
        digests = [hashlib.sha256(";".join(map(written.__getitem__, numbers[i:j])).encode()).hexdigest() if good else ""
                   for i, j, good in zip(starts[:-1].tolist(), starts[1:].tolist(), whole.tolist(), strict=True)]
        return [total(n_a), total(n_b), total(np.bincount(owner, minlength=n_words)), pa.array(digests),
                same.per_text(words, kept, starts[:-1]), pairs.per_text(words, kept, starts[:-1])]


ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same array<int>, pairs array<long>"
)


def _align_batches(batches, shared):
    aligner = Aligner(shared.value)
    names = [field.split()[0] for field in ALIGNED_SCHEMA.split(", ")]
    for batch in batches:
        texts = utf8(batch.column(1))
        start = size = 0
        for end, text in enumerate(texts, start=1):
            size += len(text)
            if size >= CHUNK_BYTES or end == len(texts):
                columns = aligner.align([t.decode("utf-8", "replace") for t in texts[start:end]])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *columns], names=names)
                start, size = end, 0


def _count_same(batches, size):
    """One vector of counts per task, handed on as its filled places."""
    counts = np.zeros(size, np.int64)
    for batch in batches:
        ids = batch.column(0).flatten().to_numpy(zero_copy_only=False)
        counts += np.bincount(ids, minlength=size)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["a", "n"])


def _sum_same(batches, shared):
    """Per document, links of equal tokens: the sum of their counts, and how many are the best of their second id."""
    counts, best = shared.value
    for batch in batches:
        ids = batch.column(1)
        values, ends = ids.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        total = lambda per_id: pa.array(np.diff(np.append(0, np.cumsum(per_id[values]))[ends]))
        yield pa.RecordBatch.from_arrays([batch.column(0), total(best), total(counts)], names=["row", "n_best", "count_sum"])


def align_vocabularies(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Per document, the groups that both tokenizers cut and how common their links are in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that are the most frequent of their second id, ties
    included), ``count_sum`` (of the links' corpus-wide counts) and
    ``groups_sha256``.

    Null and empty texts have no tokens, nor have texts that a tokenizer
    alters; all their numbers are 0 and the digest is empty.  Rows that share
    an id are separate documents.  The tokenizer files are read where the job
    is started.
    """
    context = docs.sparkSession.sparkContext
    pair = VocabularyPair(first_path, second_path)
    aligned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_align_batches, shared=context.broadcast(pair)), ALIGNED_SCHEMA)
    aligned = settle(aligned.withColumn("row", F.monotonically_increasing_id()))

    same = aligned.select("same").mapInArrow(partial(_count_same, size=len(pair.same)), "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
    pairs = settle(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    # Both results are at most as long as a vocabulary.
    counts = np.zeros(len(pair.same), np.int64)
    found = same.toPandas()
    counts[found["a"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    top = np.zeros(len(pair.second_bytes), np.int64)
    others = pairs.groupBy((F.col("pair") % (1 << 32)).alias("b")).agg(F.max("n").alias("n")).toPandas()
    top[others["b"].to_numpy(np.int64)] = others["n"].to_numpy(np.int64)
    linked = np.flatnonzero(counts)
    np.maximum.at(top, pair.same[linked], counts[linked])
    best = np.zeros(len(counts), np.int64)
    best[linked] = counts[linked] == top[pair.same[linked]]

    equal = aligned.select("row", "same").mapInArrow(
        partial(_sum_same, shared=context.broadcast((counts, best))), "row long, n_best long, count_sum long")
    tops = docs.sparkSession.createDataFrame(list(enumerate(top.tolist())), "b long, top long")
    valued = pairs.withColumn("b", F.col("pair") % (1 << 32)).join(F.broadcast(tops), "b").select(
        "pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_best"))
    irregular = aligned.select("row", F.explode("pairs").alias("pair")).join(broadcast_if_small(valued, 1_000_000), "pair").select(
        "row", F.col("is_best").alias("n_best"), F.col("n").alias("count_sum"))
    sums = equal.unionByName(irregular).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "pairs").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def run_align_vocabularies(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The byte-level 50k against the 32k piece vocabulary in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_vocabularies(read_table(spark, base_dir, "documents"),
                              os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


ship_with_tasks(__name__)
