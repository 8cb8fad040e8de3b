"""Near duplicates by SimHash, against a brute-force comparison of all pairs."""

import numpy as np
import xxhash

from crewlens.llm import simhash

# Made-up texts for the tests.
WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text, size=4):
    words = (text or "").lower().encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    ids = sorted(prints)
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= distance and component[b] > component[a]:
                    component[b], changed = component[a], True
    return component


def made_up_docs(n=160):
    rng = np.random.default_rng(5)
    docs = []
    for i in range(n):
        if i % 4 == 0 or not docs:
            text = " ".join(rng.choice(WORDS, rng.integers(1, 300)))
        else:
            words = docs[rng.integers(len(docs))][1].split() or ["x"]
            words[rng.integers(len(words))] = str(rng.choice(WORDS))
            text = " ".join(words)
        docs.append((1000 - i, text))
    return docs + [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "ONE two"), (6, "one  two")]


def test_matches_brute_force(spark):
    docs = made_up_docs()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in docs}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert all(len(r["fingerprint"]) == 16 for r in got.values())
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(prints)


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (5, 300), dtype=np.uint64)
    near = base.copy()
    for row in flips:
        near ^= row * (rng.random(300) < 0.8)
    prints = np.unique(np.concatenate([base, near]))
    trie, other = simhash.Trie(prints), simhash.Trie(np.unique(near))
    found = {(int(a), int(b)) for x, y in simhash.close_pairs(trie, trie, 4) for a, b in zip(x, y, strict=True)}
    distances = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert found == {(int(a), int(b)) for a, b in np.argwhere(distances <= 4) if a < b}
    across = [(int(a), int(b)) for x, y in simhash.close_pairs(trie, other, 4) for a, b in zip(x, y, strict=True)]
    wanted = np.argwhere(np.bitwise_count(prints[:, None] ^ other.prints[None, :]) <= 4)
    assert sorted(across) == [(int(a), int(b)) for a, b in wanted]


def test_keeps_one_document_of_each_group(spark):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, component_id int")
    component = plain_components({i: plain_fingerprint(t) for i, t in docs})
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (9, "a b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(df).collect())
    assert got == [(0, None), (0, None), (3, 3), (3, 3), (9, 3)]
    assert simhash.near_duplicates(df.where("false")).count() == 0
    assert simhash.keep_one_per_group(df).count() == 4
