"""WARC archives: an exact round trip at any split size, and revisits of equal payloads."""

import base64
import gzip
import hashlib
import io
import random

from crewlens.llm import warc
from crewlens.sources.tables import read_table


def expected(pages):
    first = {}
    for page, html in pages:
        key = html or ""
        if page is not None:
            first[key] = min(page, first.get(key, page))
    out = []
    for page, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        origin = first.get(html or "")
        out.append((page, len(data), digest) + (("response", None) if origin in (page, None) else ("revisit", origin)))
    return sorted(out, key=str)


def test_round_trip_of_pages(spark, sf_dir, scratch):
    pages = read_table(spark, sf_dir, "pages")
    want = expected([(r["page_id"], r["html"]) for r in pages.collect()])
    got = warc.archive_pages(pages, f"{scratch}/a", split_bytes=10_000)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_odd_pages(spark, scratch):
    rows = [(5, "u", "same"), (3, "u v\r\n", "same"), (9, None, "same"), (3, "u", "same"), (7, "u", None), (8, "u", ""),
            (None, "u", "same"), (10, "u", "é" * 100_000), (11, "u", "\r\n\r\nWARC/1.1\r\n"), (-4, "u", "x")]
    df = spark.createDataFrame([(*r, "y") for r in rows], "page_id long, url string, html string, refers_to string")
    got = sorted(map(tuple, warc.archive_pages(df, f"file://{scratch}/b").collect()), key=str)
    assert got == expected([(r[0], r[2]) for r in rows])
    assert warc.archive_pages(df.where("false"), f"{scratch}/c").count() == 0
    archives = warc.write_archives(warc.page_records(df), f"{scratch}/d")
    payloads = {r["record_id"]: r["payload"] for r in warc.read_archives(archives).collect()}
    assert payloads["urn:page:10"].decode() == "é" * 100_000 and payloads["urn:page:5"] is None


def test_ranges_own_the_records_that_start_inside():
    rng = random.Random(1)
    records = [warc.encode_record(f"urn:page:{i}", "u", rng.randbytes(rng.choice([0, 50, 90_000])), None, "d") for i in range(40)]
    data = b"".join(records)
    assert gzip.decompress(data).count(b"WARC-Type: response") == 40
    for size in (997, 30_011, len(data)):
        found = [warc.decode_record(r)["record_id"] for start in range(0, len(data), size)
                 for r in warc.read_range(io.BytesIO(data), start, min(start + size, len(data)))]
        assert found == [f"urn:page:{i}" for i in range(40)]
