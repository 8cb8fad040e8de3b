"""Personal data, against plain regular expressions in Python; all values here are made up."""

import hashlib
import re

from crewlens.llm import privacy
from crewlens.sources.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    spans = {k: [m.span() for m in re.finditer(p, text or "") if valid(k, m.group())] for k, p in PLAIN.items()}
    listed = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
    return (*(len(found) for found in spans.values()), hashlib.sha256(listed.encode()).hexdigest()), listed


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        want, listed = expected(texts[r["doc_id"]])
        assert tuple(r[1:6]) == want, texts[r["doc_id"]]
        assert r["spans"].startswith(listed) and (listed or not r["spans"])


def test_documents(spark, sf_dir):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, sf_dir, "documents").collect()}
    check(privacy.run_privacy_report(spark, sf_dir).collect(), texts)


def test_tricky_texts(spark):
    texts = [None, "", "a@b.c_d@e.f a@b.c.d@e.f x@y @z.w a.@b-.c.", "1.2.3.4.5 256.1.1.1 001.02.3.255 1.2.3 9.9.9.9999",
             "4111 1111-1111 1111 4111  1111111111111111 41111111111111111111", "é🙂 4111111111111111é 4111-1111-1111-1111-",
             "+1 (23) 456-78.9) +12 +1234567 +12345678 ++49 (0) 123456 7", "+4111111111111111", "1" * 40_000,
             "a" * 40_000 + "@", "1 " * 20_000, "é x@y.zz " * 50]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, email int")
    check(privacy.privacy_report(df).collect(), dict(enumerate(texts)))
    assert privacy.privacy_report(df.where("false")).count() == 0


def test_revealing_terms_are_hidden(spark):
    # "Quillmark" occurs only near one address, "depot" mostly elsewhere.
    rows = [(i, f"letter {i} Quillmark of the depot writes from q@mail.example today{i}") for i in range(4)]
    rows += [(i, f"the depot opens at {i} today") for i in range(4, 400)]
    rows += [(500, "Quillmark alone stays")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in privacy.sanitise(df).collect()}
    assert "Quillmark" not in texts[1] and "[email]" in texts[1] and "of the depot" in texts[1]
    assert all(texts[i] == t for i, t in rows[4:])


def test_terms_far_from_the_value_are_hidden(spark):
    # The name at the top and the address at the bottom are made up.
    rows = [(i, f"Quillmark writes {'the depot opens today ' * 20}{i} q@mail.example") for i in range(4)]
    rows += [(i, f"{i} writes that the depot opens today") for i in range(4, 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in privacy.sanitise(df).collect()}
    assert all("Quillmark" not in texts[i] and " writes the depot opens" in texts[i] for i in range(4))
    assert all(texts[i] == t for i, t in rows[4:])
