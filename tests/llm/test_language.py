"""Language identification: held-out accuracy, exact cosines on small texts, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from crewlens.llm import language
from crewlens.sources.tables import read_table


def test_held_out_accuracy(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    got = language.run_identify_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id")
    rates = got.groupBy("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*"))
    rates = {r[0]: (r[1], r[2]) for r in rates.collect()}
    assert rates[True][1] > 150
    assert rates[True][0] > 0.97 and rates[False][0] > 0.97


def test_bundles_match_a_plain_sum():
    # Made-up text: every trigram vector is bound and added one by one.
    text, dimensions = "Abé  ab-1c", 64
    vectors = {c: language.letter_vectors(np.array([0 if c == " " else ord(c)]), dimensions)[0] for c in " abcé"}
    plain = np.zeros(dimensions)
    for a, b, c in [" ab", "abé", "bé ", " ab", "ab ", " c "]:
        plain += np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c]
    trigrams, _, n_letters = language.text_trigrams([text.encode()], language.lower_letters())
    assert n_letters[0] == 6
    assert np.array_equal(language.trigram_vectors(trigrams, dimensions).sum(axis=0), plain)


def test_odd_rows(spark):
    rows = [(1, "hello there", "en"), (2, None, "en"), (3, "", None), (4, "12 34 !?", "en"), (5, "hola señor", "es"),
            (6, "hello " * 50_000, None), (7, "hola", "es"), (7, "hola", "es"), (None, "hello", "en")]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    prototypes = language.learn_prototypes(df)
    assert prototypes.languages == ["en", "es"]
    got = [(r["doc_id"], r["lang_pred"]) for r in language.predict_languages(df, prototypes).collect()]
    assert got == [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "es"), (6, "en"), (7, "es"), (7, "es"),
                   (None, "en")]
    assert language.identify_languages(df.where("false")).count() == 0
    kept = language.keep_identified(df)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == {1, 5, 6, 7, None}
    unlabelled = df.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language.identify_languages(unlabelled).collect()} == {"und"}
    assert language.keep_identified(unlabelled).count() == 6


def test_null_rows_of_a_table(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        got = language.run_identify_languages(spark, odd)
        assert got.where("lang_pred = 'und'").count() == read_table(spark, odd, "documents").where("text is null").count()
