"""Benchmark windows in documents, against a search for every window as text."""

import hashlib
import re

import numpy as np

from crewlens.llm import decontaminate


def plain(docs, items, window=10):
    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    out = {}
    for doc, text in docs:
        have, hit, found = words(text), set(), set()
        for item, passage in items:
            want = words(passage)
            size = min(window, len(want))
            for k in range(len(want) - size + 1 if want else 0):
                for at in range(len(have) - size + 1):
                    if have[at : at + size] == want[k : k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = (len(have), len(hit), len(found), digest, bool(hit))
    return out


def made_up_tables():
    rng = np.random.default_rng(3)
    vocabulary = ["Ab", "b2", "ç", "d-e", "été", "x"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choice(vocabulary, rng.integers(10, 40)))) for i in range(12)]
    items += [(50, "short item"), (51, ""), (52, None), (53, "!!"), (54, items[0][1]), (55, "été")]
    docs = []
    for i in range(60):
        text = " ".join(rng.choice(vocabulary[:4] + vocabulary[6:], rng.integers(0, 80)))
        if i % 3 == 0:
            passage = items[rng.integers(12)][1].split()
            text += " , " + ".".join(passage[: rng.integers(8, 40)]).upper() + " " + text
        docs.append((i, text))
    return docs + [(100, None), (101, ""), (102, "a SHORT-item here short item"), (103, "word " * 30_000)], items


def rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_matches_plain_search(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs[:-1], items) | {103: (30_000, 0, 0, hashlib.sha256(b"").hexdigest(), False)}
    assert rows(decontaminate.contamination_report(d, b)) == expected
    clean = decontaminate.remove_contaminated(d, b)
    assert clean.columns == d.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, row in expected.items() if not row[-1]}


def test_blocks_give_the_same_result(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame(docs[:-1], "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    whole = rows(decontaminate.find_matches(d, b))
    parts = rows(decontaminate.find_matches(d, b, block_bytes=300))
    assert {k: (v[0], v[1], sorted(v[2]), v[3]) for k, v in whole.items()} == {
        k: (v[0], v[1], sorted(v[2]), v[3]) for k, v in parts.items()
    }


def test_empty_tables(spark):
    docs, items = made_up_tables()
    d = spark.createDataFrame(docs[:5], "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert decontaminate.contamination_report(d.where("false"), b).count() == 0
    assert not any(r["contaminated"] for r in decontaminate.contamination_report(d, b.where("false")).collect())
    assert decontaminate.remove_contaminated(d, b.where("false")).count() == 5
