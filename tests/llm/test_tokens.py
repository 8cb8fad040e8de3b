"""Token counts, against the library that the vocabulary file is made for."""

import os
import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from crewlens.llm import tokens
from crewlens.sources.tables import read_table

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def wanted(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def ours(texts):
    counts = tokens.WordCounts(tokens.MergeTable(PATH))
    return [sum(map(counts.__getitem__, t.encode().split())) for t in texts]


def test_every_character_and_odd_texts(library):
    singles = [f"a{chr(c)}b {chr(c)}" for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000]
    assigned = [t for t in singles if unicodedata.category(t[1]) != "Cn"]
    differ = [t for t, a, b in zip(assigned, wanted(library, assigned), ours(assigned), strict=True) if a != b]
    assert not differ, (len(differ), differ[:5])
    odd = ["", " ", "\x1c x", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|>", "I'LL we're 'S ''t",
           "ΟΔΟΣ Σ ΣΑΣ", "H̱ T̈ İ é", "́a ́", "x" * 3000, "1234567", "a b c", "🙂🙂 ok!!??"]
    assert ours(odd) == wanted(library, odd)


def test_random_texts(library):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdeTHINé ñ'.,-19 ßüΣ\n\t<|>", k=rng.randint(1, 400))) for _ in range(400)]
    assert ours(texts) == wanted(library, texts)


def test_documents(spark, sf_dir, library):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, sf_dir, "documents").collect()}
    got = {r["doc_id"]: r for r in tokens.run_count_tokens(spark, sf_dir).collect()}
    assert [got[i]["n_tokens"] for i in texts] == wanted(library, list(texts.values()))
    assert all(r["n_bytes"] == len(texts[i].encode()) and r["over_limit"] == (r["n_tokens"] > 2048) for i, r in got.items())
    rows = spark.createDataFrame([(1, None, 1), (1, "", 2), (None, "hi", 3)], "doc_id long, text string, n_tokens int")
    assert sorted(r["n_tokens"] for r in tokens.count_tokens(rows, PATH).collect()) == [0, 0, 1]
    assert tokens.count_tokens(rows.where("false"), PATH).count() == 0
