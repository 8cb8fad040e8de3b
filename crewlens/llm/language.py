"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram binds the
vectors of its letters, each rotated by its place, into one vector; a text is
the bundle (sum) of its trigram vectors, and so is a language's prototype over
its training texts.  A text gets the language whose prototype has the largest
cosine with it.

Bundling is linear, so training only counts trigrams per language on the
cluster.  The vectors are formed once from those counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import id_remainder, utf8
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

UNKNOWN = "und"
DIMENSIONS = 1024
CODE_POINTS = 0x110000
TRIGRAM_BITS = 21  # per letter; 0 stands for a word edge
CHARS = 1 << 21  # characters handled at a time


def lower_letters() -> np.ndarray:
    """Code point of each letter in lower case, 0 for everything else."""
    table = np.zeros(CODE_POINTS, np.int64)
    for code in range(CODE_POINTS):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each code point; the word edge (0) has one too."""
    return np.stack([np.random.default_rng(int(code)).choice(np.array([-1, 1], np.int8), dimensions) for code in codes])


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind the vectors of a trigram's letters, rotated by two, one and no places."""
    mask = (1 << TRIGRAM_BITS) - 1
    parts = [(trigrams >> shift) & mask for shift in (2 * TRIGRAM_BITS, TRIGRAM_BITS, 0)]
    codes, place = np.unique(np.concatenate(parts), return_inverse=True)
    vectors = letter_vectors(codes, dimensions) if len(codes) else np.zeros((0, dimensions), np.int8)
    first, second, third = np.split(place, 3)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def text_trigrams(texts: list[bytes], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams of all texts, the row of each, and how many letters each row has.

    Runs of non-letters count as one word edge, and texts begin and end with one.
    """
    codes = [np.frombuffer(t.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32) for t in texts]
    edge = np.zeros(1, np.uint32)
    symbols = letters[np.concatenate([part for code in codes for part in (edge, code, edge)])]
    rows = np.repeat(np.arange(len(texts)), [len(code) + 2 for code in codes])
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (rows[1:] != rows[:-1])
    symbols, rows = symbols[kept], rows[kept]
    n_letters = np.bincount(rows[symbols > 0], minlength=len(texts))
    trigrams = (symbols[:-2] << 2 * TRIGRAM_BITS) | (symbols[1:-1] << TRIGRAM_BITS) | symbols[2:]
    inside = (rows[:-2] == rows[2:]) & (symbols[1:-1] > 0)
    return trigrams[inside], rows[:-2][inside], n_letters


def _pieces(texts: list[bytes]):
    """Index ranges of about CHARS bytes each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _count_batches(batches):
    """Trigram counts per language of one task's texts; each text weighs the same."""
    letters, totals = lower_letters(), {}
    for batch in batches:
        texts, languages = utf8(batch.column(0)), np.array(batch.column(1).to_pylist(), object)
        for start, end in _pieces(texts):
            trigrams, rows, _ = text_trigrams(texts[start:end], letters)
            share = 1.0 / np.bincount(rows, minlength=end - start).clip(1)
            for language in set(languages[start:end]):
                mine = (languages[start:end] == language)[rows]
                found, place = np.unique(trigrams[mine], return_inverse=True)
                weights = np.bincount(place, share[rows[mine]], len(found))
                total = totals.setdefault(language, {})
                for trigram, weight in zip(found.tolist(), weights.tolist(), strict=True):
                    total[trigram] = total.get(trigram, 0.0) + weight
    for language, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(total), pa.string()), pa.array(list(total), pa.int64()),
             pa.array(list(total.values()), pa.float64())],
            names=["lang", "trigram", "weight"])


def _bundle_batches(batches, dimensions: int):
    """Partial prototypes of one task's trigram counts."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        trigrams, weights = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for language in set(languages):
            mine = languages == language
            part = weights[mine] @ trigram_vectors(trigrams[mine], dimensions).astype(np.float64)
            sums[language] = sums.get(language, 0) + part
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
        names=["lang", "part"])


class Prototypes:
    """Unit prototype vectors, one row per language in name order."""

    def __init__(self, vectors: dict[str, np.ndarray], dimensions: int):
        self.languages = sorted(vectors)
        self.dimensions = dimensions
        stacked = [vectors[name] / (np.linalg.norm(vectors[name]) or 1.0) for name in self.languages]
        self.matrix = np.array(stacked, np.float32).reshape(len(self.languages), dimensions)


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Prototypes from the ``text`` and ``lang`` of all given rows; rows that lack either are ignored."""
    counts = (
        labelled.where("text is not null and lang is not null").select("text", "lang")
        .mapInArrow(_count_batches, "lang string, trigram long, weight double")
        .groupBy("lang", "trigram").agg(F.sum("weight").alias("weight"))
    )
    parts = counts.mapInArrow(partial(_bundle_batches, dimensions=dimensions), "lang string, part array<double>")
    # One vector per language leaves the cluster.
    sums = (
        parts.select("lang", F.posexplode("part").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector"))
    )
    return Prototypes({r["lang"]: np.array([v["value"] for v in r["vector"]]) for r in sums.collect()}, dimensions)


class Identifier:
    """Predicts languages; keeps the vectors of trigrams it has seen in this task."""

    def __init__(self, prototypes: Prototypes):
        self.prototypes, self.letters = prototypes, lower_letters()

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        names, scores = [], []
        for start, end in _pieces(texts):
            best, cosine, n_letters = self._predict(texts[start:end])
            for row in range(end - start):
                known = n_letters[row] and self.prototypes.languages
                names.append(self.prototypes.languages[best[row]] if known else UNKNOWN)
                scores.append(cosine[row] if known else 0.0)
        return names, np.array(scores, np.float64)

    def _predict(self, texts: list[bytes]):
        trigrams, rows, n_letters = text_trigrams(texts, self.letters)
        if not len(trigrams) or not self.prototypes.languages:
            return np.zeros(len(texts), int), np.zeros(len(texts)), n_letters
        found, place = np.unique(trigrams, return_inverse=True)
        vectors = trigram_vectors(found, self.prototypes.dimensions).astype(np.float32)
        best, cosine = np.zeros(len(texts), int), np.zeros(len(texts))
        for low in range(0, len(texts), 256):
            high = min(low + 256, len(texts))
            a, b = np.searchsorted(rows, [low, high])
            counts = np.bincount((rows[a:b] - low) * len(found) + place[a:b], minlength=(high - low) * len(found))
            bundle = counts.reshape(high - low, len(found)).astype(np.float32) @ vectors
            length = np.linalg.norm(bundle, axis=1).clip(1e-9)
            cosines = bundle @ self.prototypes.matrix.T / length[:, None]
            best[low:high] = cosines.argmax(axis=1)
            cosine[low:high] = cosines.max(axis=1).clip(0, 1)
        return best, cosine, n_letters


def _predict_batches(batches, shared):
    identifier = Identifier(shared.value)
    for batch in batches:
        if batch.num_rows:
            names, scores = identifier.predict(utf8(batch.column(batch.schema.names.index("text"))))
            rest = batch.select([name for name in batch.schema.names if name != "text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*rest.schema.names, "lang_pred", "score"])


def _keep_batches(batches, shared, min_score: float):
    identifier = Identifier(shared.value)
    for batch in batches:
        if batch.num_rows:
            names, scores = identifier.predict(utf8(batch.column(batch.schema.names.index("text"))))
            yield batch.filter(pa.array((np.array(names, object) != UNKNOWN) & (scores >= min_score)))


def predict_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every row.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when no language was learned.  Equal cosines go to the language
    that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)
    inputs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out().alias("held_out"), "text")
    return inputs.mapInArrow(partial(_predict_batches, shared=shared),
                             "doc_id long, held_out boolean, lang_pred string, score double")


def is_held_out():
    """A quarter of the documents, by id, takes no part in learning; so does one without an id."""
    return F.coalesce(id_remainder(4) == 2, F.lit(True))


def identify_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Learn from the documents that are not held out, then predict all of them."""
    return predict_languages(docs, learn_prototypes(docs.where(~is_held_out()), dimensions))


def keep_identified(docs: DataFrame, min_score: float = 0.0, dimensions: int = DIMENSIONS) -> DataFrame:
    """``docs`` (all columns) without texts that have no letters or too little in common with any language.

    All labelled rows serve as training texts.  ``min_score`` is the least
    cosine with the closest prototype.  When no row
    is labelled there is nothing to compare with, and every text with letters stays.
    """
    prototypes = learn_prototypes(docs, dimensions)
    if not prototypes.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)
    return docs.mapInArrow(partial(_keep_batches, shared=shared, min_score=min_score), docs.schema)


def run_identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document of the ``documents`` table."""
    return identify_languages(read_table(spark, base_dir, "documents"))


ship_with_tasks(__name__)
