"""Set phrases of each language, mined by best-first growth.

A phrase scores by how much more often its words stand together than apart:
two million times its count, divided by the counts of the two parts it can be
cut into, for the cut with the lowest score.

Counting all phrases of up to four words would shuffle the corpus several
times over.  Growth needs only a part of them.  No phrase that begins with
``p`` occurs more often than ``p``, so its score is at most
``2,000,000 x f(p) / (f(first word) + f(p))``; for phrases that end with
``p``, the last word takes the place of the first.  Starting from pairs, only
those are grown whose bound reaches a cutoff:

1. the cutoff of a language is the score of its pair at some rank,
2. phrases of three and then four words are counted where their beginning or
   their end is open, that is, has a bound at the cutoff or above,
3. everything that scores at least the cutoff is then known, with all phrases
   that could displace it.  If enough phrases survive, the language is
   settled; otherwise it goes on with a lower cutoff.

Tasks recognise open phrases by a bit table of fixed size.  A phrase that it
lets through by chance costs a little work and changes no result.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.llm.common import settle, utf8
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

LONGEST = 4
SCALE = 2_000_000
TABLE_BITS = 1 << 26  # bits that mark open phrases, 8 MB for any corpus
CHUNK_BYTES = 2 << 20  # text that a task counts at a time; a longer text is counted by itself
ROWS = 500  # texts taken out of an Arrow batch at a time
SEED = 42  # of Spark's xxhash64

BORDER = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
_letters = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BORDER * 10)


def split_words(texts: list[bytes]) -> list[bytes]:
    """Words of the texts in order, A-Z in lower case, with a border wherever a piece ends."""
    return BORDER.join(texts).translate(_letters).replace(BORDER, b" \xff ").split()


class OpenPhrases:
    """Tells whether a phrase of a language may be open, from a table of hash bits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __call__(self, kind: bytes, lang: bytes, phrases: list[bytes]) -> np.ndarray:
        start = kind + lang + b"\t"
        hashes = np.fromiter((xxhash.xxh64_intdigest(start + p, SEED) for p in phrases), np.uint64, len(phrases))
        at = hashes % np.uint64(TABLE_BITS)
        return (self.bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def count_chunk(texts: list[bytes], lang: bytes, size: int, is_open: OpenPhrases | None) -> tuple[list[bytes], np.ndarray]:
    """Phrases of ``size`` words in the texts and their counts.

    Longer phrases grow from shorter ones.  A word must be open to be part of
    a pair, and a phrase of three or more words needs an open beginning or an
    open end.
    """
    words = pa.array(split_words(texts), pa.binary()).dictionary_encode()
    codes, names = words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()
    usable = np.array([name != BORDER for name in names], bool)
    if size == 1:
        counts = np.bincount(codes, minlength=len(names))[usable]
        return [name for name in names if name != BORDER], counts
    if len(names):
        usable &= is_open(b"w", lang, names)
    at, numbers, phrases = np.flatnonzero(usable[codes]), np.append(codes, -1), names  # where usable words run on, what starts there, its texts
    for length in range(2, size + 1):
        at = at[at + length - 1 < len(codes)]
        at = at[usable[codes[at + length - 1]]]
        before, after, grown = numbers[at], numbers[at + 1], at
        if length > 2:
            # The last mark is for the number -1, of a phrase that did not grow.
            begins, ends = (np.append(is_open(kind, lang, phrases), False) for kind in (b"b", b"e"))
            chosen = begins[before] | ends[after]
            before, after, grown = before[chosen], after[chosen], at[chosen]
        # A phrase is its beginning and a word or, if only its end has grown, a word and that end (below zero).
        keys = np.where(before >= 0, before * len(names) + codes[grown + length - 1], -1 - after * len(names) - codes[grown])
        keys, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        phrases = [phrases[k // len(names)] + b" " + names[k % len(names)] if k >= 0
                   else names[(-1 - k) % len(names)] + b" " + phrases[(-1 - k) // len(names)] for k in keys.tolist()]
        numbers = np.full(len(codes) + 1, -1)
        numbers[grown] = inverse
    return phrases, counts


def _count_batches(batches, size, shared):
    is_open = OpenPhrases(shared.value) if shared else None
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        held: dict[str, int] = {}
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            for lang, text in zip(part.column(0).to_pylist(), utf8(part.column(1)), strict=True):
                waiting.setdefault(lang, []).append(text)
                held[lang] = held.get(lang, 0) + len(text)
                if held[lang] >= CHUNK_BYTES:
                    yield _counted(waiting.pop(lang), lang, size, is_open)
                    held.pop(lang)
        for lang in list(waiting):
            yield _counted(waiting.pop(lang), lang, size, is_open)


def _counted(texts: list[bytes], lang: str, size: int, is_open: OpenPhrases | None) -> pa.RecordBatch:
    phrases, counts = count_chunk(texts, lang.encode(), size, is_open)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
        names=["lang", "phrase", "a"])


def count_phrases(docs: DataFrame, size: int, open_phrases: DataFrame | None = None) -> DataFrame:
    """``lang``, ``phrase`` and its count ``a``, for phrases of ``size`` words that grow from open ones.

    ``open_phrases`` has a ``mark`` per open word, beginning or end.
    """
    shared = None
    if open_phrases is not None:
        slot = F.xxhash64("mark").bitwiseAND(F.lit(TABLE_BITS - 1))
        cells = open_phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
        table = np.zeros(TABLE_BITS >> 6, np.int64)
        table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
        shared = docs.sparkSession.sparkContext.broadcast(table.view(np.uint64))
    return docs.mapInArrow(partial(_count_batches, size=size, shared=shared), "lang string, phrase string, a long").groupBy(
        "lang", "phrase").agg(F.sum("a").alias("a"))


def _mark(kind: str, phrase="phrase"):
    return F.concat(F.lit(kind), "lang", F.lit("\t"), phrase).alias("mark")


def scored(phrases: DataFrame, size: int, known: DataFrame) -> DataFrame:
    """``phrases`` with ``score``, and ``l`` and ``r`` of the cut that gives it.

    ``known`` holds the counts of shorter phrases.  A phrase with an unknown
    part scores below the cutoff and gets no score.
    """
    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    cuts = phrases.select("lang", "phrase", "a", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), part(1, k).alias("left"), part(k + 1, size - k).alias("right")) for k in range(1, size)])))
    count = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(count("left", "l"), ["lang", "left"], "left").join(count("right", "r"), ["lang", "right"], "left")
    score = F.expr(f"(cast(a as decimal(20,0)) * {SCALE}) div (cast(l as decimal(20,0)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_c"), F.count_if(F.col("l").isNull() | F.col("r").isNull()).alias("_unknown"))
    value = lambda name: F.when(F.col("_unknown") == 0, F.col(f"_c.{name}")).alias(name)
    return best.select("lang", "phrase", "a", value("l"), value("r"), value("score"))


def open_marks(phrases: DataFrame, words: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Marks of the phrases whose extensions, to the right or to the left, may reach the cutoff."""
    sides = phrases.join(cutoffs, "lang").select("lang", "phrase", "a", "cutoff", F.inline(F.array(
        F.struct(F.lit("b").alias("kind"), F.substring_index("phrase", " ", 1).alias("word")),
        F.struct(F.lit("e").alias("kind"), F.substring_index("phrase", " ", -1).alias("word")))))
    counted = sides.join(words.select("lang", F.col("phrase").alias("word"), F.col("a").alias("f")), ["lang", "word"])
    bound = F.expr(f"(cast(a as decimal(20,0)) * {SCALE}) div (cast(a as decimal(20,0)) + f)")
    return counted.where(bound >= F.col("cutoff")).select(F.concat("kind", "lang", F.lit("\t"), "phrase").alias("mark"))


def displaced(shorter: DataFrame, longer: DataFrame, size: int, share: int) -> DataFrame:
    """Phrases of ``size`` words in ``shorter`` that mostly occur inside one phrase of ``longer``, with a word more."""
    ends = F.array(F.substring_index("phrase", " ", size), F.substring_index("phrase", " ", -size))
    inside = longer.select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    return shorter.join(inside, ["lang", "phrase"]).where(F.col("_longer") * 100 >= F.col("a") * share).select("lang", "phrase")


def find_phrases(docs: DataFrame, top: int = 2000, least: int = 30, share: int = 80, first_rank: int | None = None) -> DataFrame:
    """The ``top`` phrases of two to four words per language, by score, count and text.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null
    language is ``und`` and a null text is empty.  Repeated rows count each.
    Phrases occur at least ``least`` times.  One that lies within a longer
    such phrase, which has at least ``share`` percent of its occurrences, is
    left out.  ``first_rank`` is the rank among the pairs that gives the first
    cutoff (default: twice ``top``); it affects the work and not the result.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (the counts of its parts), ``n`` (all words of the language), ``score``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    all_words = settle(count_phrases(docs, 1))
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    often = F.col("a") >= least
    words = all_words.where(often)
    word_marks = words.select(_mark("w"))
    pairs = settle(scored(count_phrases(docs, 2, word_marks).where(often), 2, words))

    rank, results = first_rank or 2 * top, []
    going = settle(pairs.select("lang").distinct())
    while not going.isEmpty():
        order = Window.partitionBy("lang").orderBy(F.desc("score"))
        at_rank = pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rank).groupBy("lang").agg(
            F.min("score").alias("_score"), F.count(F.lit(1)).alias("_pairs"))
        cutoffs = settle(at_rank.join(going, "lang").select("lang", F.when(F.col("_pairs") < rank, 0).otherwise(F.col("_score")).alias("cutoff")))
        levels, marks = {1: words, 2: pairs}, word_marks
        for size in range(3, LONGEST + 1):
            marks = marks.unionByName(open_marks(levels[size - 1], words, cutoffs))
            counted = settle(count_phrases(docs, size, marks).where(often))
            known = reduce(DataFrame.unionByName, [level.select("lang", "phrase", "a") for level in levels.values()])
            levels[size] = settle(scored(counted, size, known))
        found = []
        for size in range(2, LONGEST + 1):
            good = levels[size].join(cutoffs, "lang").where("score >= cutoff")
            if size < LONGEST:
                good = good.join(displaced(good, levels[size + 1], size, share), ["lang", "phrase"], "left_anti")
            found.append(good)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = settle(reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        open_still = cutoffs.join(ranked.groupBy("lang").agg(F.max("rank").alias("_found")), "lang", "left").where(
            (F.col("cutoff") > 0) & (F.coalesce("_found", F.lit(0)) < top))
        going = settle(open_still.select("lang"))
        results.append(ranked.join(going, "lang", "left_anti"))
        rank *= 8
    if not results:
        results = [pairs.selectExpr("*", "0 as rank", "0L as cutoff").limit(0)]
    return reduce(DataFrame.unionByName, results).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_find_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_phrases(read_table(spark, base_dir, "documents"))


ship_with_tasks(__name__)
