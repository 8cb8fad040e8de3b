"""Personal data in texts, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Hiding such a value is not enough when other words of the text still point to it.
So the corpus itself tells how much a term reveals of a value: with n(x) the
number of documents that hold x, of N in all,

    disclosure = log(n(term, value) * N / (n(term) * n(value))) / log(N / n(value))

is the share of the value's information that the term carries.  It is 1 for a
term that occurs only together with the value, and about 0 for an unrelated
one.  In documents that hold the value, terms above one threshold are
generalised and terms above a higher one removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import broadcast_if_small, settle
from crewlens.sources.tables import read_table

# Each pattern finds what its plain form below finds.  Possessive repeats and the
# conditions on what stands before keep long runs of letters or digits linear.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}]{3,}"
SUPPORT = 3  # different texts that a term must share with a value
GENERALISE_AT, REMOVE_AT = 0.75, 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        number = digit.cast("int")
        doubled = number * 2
        return F.when(place % 2 == 0, number).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(digits, weighed), F.lit(0), lambda total, n: total + n) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"),
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _total_length(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda total, part: total + F.length(part))


def _locate(df: DataFrame, text: str, patterns: dict[str, Column]) -> DataFrame:
    """Add an array column of (start, end, value) per pattern, in code points, end exclusive."""
    # Matches, and what lies between them, are columns of their own, so each pattern runs once per text.
    df = df.withColumns({f"{kind}_found": F.regexp_extract_all(text, pattern, F.lit(0)) for kind, pattern in patterns.items()})
    df = df.withColumns({f"{kind}_gaps": F.when(F.size(f"{kind}_found") > 0, F.split(text, pattern, -1))
                         for kind, pattern in patterns.items()})

    def spans(kind: str) -> Column:
        found, gaps = F.col(f"{kind}_found"), F.col(f"{kind}_gaps")

        def span(value: Column, i: Column) -> Column:
            start = _total_length(F.slice(gaps, 1, i + 1)) + _total_length(F.slice(found, 1, i))
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

        return F.coalesce(F.transform(found, span), F.array().cast("array<struct<start:int,end:int,value:string>>"))

    return df.withColumns({kind: spans(kind) for kind in patterns}).drop(
        *(f"{kind}_{part}" for kind in patterns for part in ("found", "gaps")))


def _holds(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda span: test(span["value"])


def find_values(docs: DataFrame) -> DataFrame:
    """``docs`` plus the array columns ``email``, ``ip``, ``card`` and ``phone`` of (start, end, value)."""
    located = _locate(docs, "text", {kind: F.lit(pattern) for kind, pattern in PATTERNS.items()})
    return located.withColumns({kind: F.filter(kind, _holds(test)) for kind, test in VALID.items()})


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _holders(found: DataFrame) -> DataFrame:
    """``doc_id``, the protected ``values`` and the text without them (``rest``), for each document that holds any."""
    def named(kind: str) -> Callable[[Column], Column]:
        normal = F.lower if kind in ("email", "ip") else _digits
        return lambda s: F.concat(F.lit(f"{kind}:"), normal(s["value"]))

    def blank(text: Column, span: Column) -> Column:
        return F.overlay(text, F.repeat(F.lit(" "), span["end"] - span["start"]), span["start"] + 1)

    values = F.array_distinct(F.concat(*(F.transform(kind, named(kind)) for kind in PATTERNS)))
    return found.where(F.greatest(*(F.size(kind) for kind in PATTERNS)) > 0).select(
        "doc_id", values.alias("values"), F.aggregate(F.concat(*PATTERNS), F.col("text"), blank).alias("rest"))


def revealing_terms(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``disclosure`` of terms that reach the lower threshold."""
    total = float(docs.count())
    held = holders.select(F.explode("values").alias("value"), F.xxhash64("rest").alias("text_hash"))
    values = broadcast_if_small(
        held.groupBy("value").agg(F.count("*").alias("n_value"), F.count_distinct("text_hash").alias("n_texts"))
        .where((F.col("n_texts") >= SUPPORT) & (F.col("n_value") < total)).select("value", "n_value"))

    # As n(term, value) is at most n(value), a term in more documents than this stays below the threshold.
    def most(n_value: Column) -> Column:
        return F.pow(F.lit(total), 1 - GENERALISE_AT) * F.pow(n_value, GENERALISE_AT) * (1 + 1e-9)

    largest = values.agg(F.coalesce(F.max("n_value"), F.lit(0))).first()[0]
    terms = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    terms = broadcast_if_small(terms.where(F.col("n_term").between(F.lit(SUPPORT), most(F.lit(largest)))))
    pairs = (
        holders.select(F.explode("values").alias("value"), "rest").join(values, "value")
        .select("value", "n_value", F.xxhash64("rest").alias("text_hash"), F.explode(_terms(F.col("rest"))).alias("term"))
        .join(terms, "term").where(F.col("n_term") <= most(F.col("n_value")))
        .groupBy("value", "n_value", "term", "n_term")
        .agg(F.count("*").alias("n_both"), F.count_distinct("text_hash").alias("n_texts"))
        .where(F.col("n_texts") >= SUPPORT)
    )
    carried = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_value")))
    return pairs.select("value", "term", (carried / F.log(total / F.col("n_value"))).alias("disclosure")).where(
        F.col("disclosure") >= GENERALISE_AT)


def _any_of(terms: Column) -> Column:
    """A pattern for the terms as whole words; one that never matches when there are none."""
    words = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_sort(terms), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(terms) > 0, words).otherwise(F.lit("(?!)"))


def find_private_spans(docs: DataFrame) -> DataFrame:
    """Values and revealing terms of every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns both, with the array columns
    ``email``, ``ip``, ``card``, ``phone``, ``generalised`` and ``removed`` of
    (start, end, value).  A null text counts as empty.  Rows that share an id
    share their revealing terms.  Documents without a value are left alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    holders = settle(_holders(find_values(docs)))
    revealing = broadcast_if_small(revealing_terms(docs, holders))
    removed = F.col("disclosure") >= REMOVE_AT
    by_doc = broadcast_if_small(
        holders.select("doc_id", F.explode("values").alias("value")).join(revealing, "value").groupBy("doc_id", "term")
        .agg(F.max("disclosure").alias("disclosure")).groupBy("doc_id")
        .agg(F.collect_set(F.when(removed, F.col("term"))).alias("remove"),
             F.collect_set(F.when(~removed, F.col("term"))).alias("generalise")))
    found = find_values(docs).join(by_doc, "doc_id", "left")
    nothing = F.array().cast("array<string>")
    found = found.withColumns({"generalise": _any_of(F.coalesce("generalise", nothing)),
                               "remove": _any_of(F.coalesce("remove", nothing))})
    found = _locate(found, "text", {"generalised": F.col("generalise"), "removed": F.col("remove")})

    def apart(term: Column) -> Column:
        overlaps = lambda value: (value["start"] < term["end"]) & (term["start"] < value["end"])
        return ~F.exists(F.concat(*PATTERNS), overlaps)

    return found.select("doc_id", "text", *PATTERNS, F.filter("generalised", apart).alias("generalised"),
                        F.filter("removed", apart).alias("removed"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with values named by kind, revealing terms generalised or removed."""
    found = find_private_spans(docs)
    labels = {kind: F.lit(f"[{kind}]") for kind in PATTERNS} | {"generalised": F.lit("[term]"), "removed": F.lit("")}

    def labelled(label: Column) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), label.alias("label"))

    every = F.array_sort(F.concat(*(F.transform(kind, labelled(label)) for kind, label in labels.items())))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def replace(done: Column, span: Column) -> Column:
        # Where values of two kinds overlap, the later one only hides what is left.
        kept = F.substring("text", done["end"] + 1, F.greatest(span["start"] - done["end"], F.lit(0)))
        return F.struct(F.concat(done["text"], kept, F.when(span["end"] > done["end"], span["label"]).otherwise("")).alias("text"),
                        F.greatest(done["end"], span["end"]).alias("end"))

    finish = lambda done: F.concat(done["text"], F.substring("text", done["end"] + 1, F.length("text")))
    return found.withColumn("spans", every).select("doc_id", F.aggregate("spans", start, replace, finish).alias("text"))


def privacy_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, all spans as ``kind:start:end``, and a checksum of those of the four kinds of values."""
    found = find_private_spans(docs)

    def written(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))

    listed = {kind: F.transform(kind, written(kind)) for kind in (*PATTERNS, "generalised", "removed")}
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.array_join(F.concat(*(listed[kind] for kind in PATTERNS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*listed.values()), ",").alias("spans"),
    )


def run_privacy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return privacy_report(read_table(spark, base_dir, "documents"))
