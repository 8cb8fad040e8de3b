"""Phrase mining against a plain count of all phrases; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from crewlens.llm import phrases


def plain(docs, top, least, share):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    rows = []
    for lang, f in counts.items():
        good = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = defaultdict(int)
        for p in good:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], f[p])
        scored = []
        for p in good:
            if inside[p] * 100 >= share * f[p]:
                continue
            cuts = [(2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], start=1):
            rows.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def _corpus(seed):
    pick = random.Random(seed)
    common = ["the", "of", "The", "a", "é", "and", "in", "to", "-", "x"]
    set_phrases = ["new york city hall", "once upon a time", "of the people", "by and large", "kith kin", "état de siège", "a a a a a"]
    docs = []
    for i in range(250):
        parts = [pick.choice(set_phrases) if pick.random() < 0.3 else pick.choice(common + [f"w{pick.randrange(40)}"]) for _ in range(60)]
        text = "".join(p + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "? "]) for p in parts)
        docs.append((text, pick.choice(["en", "en", "fr", None])))
    return docs + [docs[0]] * 40 + [(None, "en"), ("", "fr"), (" .,; ", "de"), ("long " * 30_000, "long")]


@pytest.mark.parametrize(("top", "least", "first_rank"), [(15, 5, 3), (40, 12, 100), (5000, 5, None)])
def test_matches_a_plain_count(spark, top, least, first_rank):
    docs = _corpus(top)
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, a int")
    got = phrases.find_phrases(df, top=top, least=least, first_rank=first_rank).collect()
    assert sorted(map(tuple, got)) == plain(docs, top, least, 80)


def test_longer_phrase_with_common_words(spark):
    """"bank of america" gives way to "the bank of america", although "the bank" and "bank of" are no set phrases."""
    docs = [("the bank of america", "en")] * 30 + [("the, of", "en")] * 3000 + [("kith kin, kith, kith", "en")] * 20
    df = spark.createDataFrame(docs, "text string, lang string")
    got = phrases.find_phrases(df, top=1, least=10, first_rank=1).collect()
    assert [row.phrase for row in got] == ["kith kin"]
    assert sorted(map(tuple, got)) == plain(docs, 1, 10, 80)


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_documents_table(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, phrases.run_find_phrases(spark, sf_dir).collect())) == plain(docs, 2000, 30, 80)
