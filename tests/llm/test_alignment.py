"""Token alignment against a plain loop over the tokens of both libraries."""

import hashlib
import os
from collections import Counter

import pytest

from crewlens.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the tokenizer files")


def plain(docs):
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    back = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    groups, links = {}, Counter()
    for doc, text in docs:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        ids = a.ids
        b = second.encode(text or "")
        bytes_a = [bytes(back[c] for c in t) for t in a.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        groups[doc] = []
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            continue
        i = j = end_a = end_b = 0
        part = ([], [])
        while i < len(ids) or j < len(b):
            if end_a <= end_b:
                end_a += len(bytes_a[i])
                part[0].append(ids[i])
                i += 1
            else:
                end_b += len(bytes_b[j])
                part[1].append(b[j])
                j += 1
            if end_a == end_b:
                groups[doc].append(part)
                links[part[0][-1], part[1][-1]] += 1
                part = ([], [])
    top = Counter()
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    rows = []
    for doc, parts in groups.items():
        ends = [(a[-1], b[-1]) for a, b in parts]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)
        rows.append((doc, sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(parts),
                     sum(links[e] == top[e[1]] for e in ends), sum(links[e] for e in ends),
                     hashlib.sha256(written.encode()).hexdigest() if parts else ""))
    return sorted(rows)


def test_odd_texts(spark):
    texts = [None, "", " ", "a", "Hello world, hello!", "<|endoftext|> <s> </s> <0x41>", "▁x", "🙂🙂 néé \x00 �", "x" * 5000,
             "tab\tand\n\nlines  ", "word " * 20_000, "Hello world, hello!", "über 12345 &amp; ©"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    assert sorted(map(tuple, alignment.align_vocabularies(df, *FILES).collect())) == plain(list(enumerate(texts)))
    assert alignment.align_vocabularies(df.limit(0), *FILES).count() == 0


def test_rows_with_one_id_are_separate_documents(spark):
    df = spark.createDataFrame([(1, "one text"), (1, "one text"), (1, None), (None, "x")], "doc_id long, text string")
    got = [(r["doc_id"], r["n_a"] > 0) for r in alignment.align_vocabularies(df, *FILES).collect()]
    assert sorted(got, key=str) == [(1, False), (1, True), (1, True), (None, True)]


def test_documents_table(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, alignment.run_align_vocabularies(spark, sf_dir).collect())) == plain(docs)
