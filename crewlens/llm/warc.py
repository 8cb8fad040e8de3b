"""WARC archives of web pages: a writer, and a reader that splits files over tasks.

Every record is a gzip member of its own.  The reader cuts files into byte
ranges.  A task looks for the gzip magic from the start of its range, and takes
a candidate as a record only when the decoded bytes begin with a WARC header.
It then reads member after member.  A record belongs to the range in which it
starts, and may end beyond it.

Archives live in a folder that all executors reach, given as a path or a URI
that PyArrow's file systems know.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import broadcast_if_small, settle, utf8
from crewlens.session import job_dir
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 64 << 10
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 32 << 20
SALTS = 16
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: the whole response, or a revisit with the response's head alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(uri.split()) if uri else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    header = ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()
    return packer.compress(header + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> dict:
    """The fields of RECORDS; fails when a payload doesn't match its digest."""
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    length = len(payload)
    if revisit:
        length = int(dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])["Content-Length"])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": length, "payload": None if revisit else payload}


def _write_batches(batches, folder: str, date: str):
    """One archive per task; a repeated task writes another file, and only the finished one is reported."""
    system, path = _file_system(folder)
    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
    stream = None
    for batch in batches:
        ids, uris, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
        for record_id, uri, payload, first in zip(ids, uris, utf8(batch.column(2)), refers, strict=True):
            stream = stream or system.open_output_stream(f"{path}/{name}", compression=None)
            size += stream.write(encode_record(record_id, uri, payload, first, date))
    if stream:
        stream.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})


def write_archives(records: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``record_id``, ``target_uri``, ``payload`` (text) and ``refers_to`` as archives in ``folder``.

    A record with ``refers_to`` becomes a revisit.  Returns ``path`` and ``bytes``
    of each archive, settled, so that the files are written once.
    """
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return settle(records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(
        partial(_write_batches, folder=folder, date=date), "path string, bytes long"))


def _find_record(stream, start: int, end: int) -> int | None:
    """Offset of the first record that starts in [start, end)."""
    while start < end:
        stream.seek(start)
        chunk = stream.read(min(CHUNK, end - start) + len(MAGIC) - 1)
        at = chunk.find(MAGIC)
        while at >= 0:
            stream.seek(start + at)
            try:
                if zlib.decompressobj(31).decompress(stream.read(1024), len(VERSION)) == VERSION:
                    return start + at
            except zlib.error:
                pass  # the magic's bytes inside a member
            at = chunk.find(MAGIC, at + 1)
        start += CHUNK
    return None


def read_range(stream, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start in [start, end)."""
    at = _find_record(stream, start, end)
    while at is not None and at < end:
        stream.seek(at)
        waiting = b""
        while at < end:
            member, parts, fed = zlib.decompressobj(31), [], 0
            while not member.eof:
                waiting = waiting or stream.read(CHUNK)
                if not waiting:
                    raise ValueError(f"archive ends inside the record at {at}")
                fed += len(waiting)
                parts.append(member.decompress(waiting))
                waiting = member.unused_data
            yield b"".join(parts)
            at += fed - len(waiting)
            waiting = waiting or stream.read(CHUNK)
            if not waiting.startswith(MAGIC[: len(waiting)]):
                break
            if not waiting:
                return
        if at < end:  # something other than a record follows
            at = _find_record(stream, at, end)


def _read_batches(batches, payloads: bool):
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in (field.split()[0] for field in RECORDS.split(", "))])
    for batch in batches:
        for split in batch.to_pylist():
            system, path = _file_system(split["path"])
            rows, size = [], 0
            with system.open_input_file(path) as stream:
                for data in read_range(stream, split["start"], split["end"]):
                    rows.append(decode_record(data))
                    if not payloads:
                        rows[-1]["payload"] = None
                    size += len(data) if payloads else 300
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the archives (``path``, ``bytes``), in ranges of ``split_bytes`` spread over tasks.

    Without ``payloads`` that column is null, but each payload is still read and
    held against its digest.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.where("bytes > 0").select("path", "bytes", start.alias("start")).select(
        "path", "start", F.least("bytes", F.col("start") + split_bytes).alias("end"))
    # A fixed number of partitions: by size, adaptive execution would put these few bytes into one task.
    return splits.repartition(max(1, splits.count()), "path", "start").mapInArrow(partial(_read_batches, payloads=payloads), RECORDS)


def page_records(pages: DataFrame) -> DataFrame:
    """Pages as records; a page whose payload an earlier page has refers to the earliest one.

    A null html is an empty payload.  Rows that repeat the earliest page are
    responses like it.  A page without an id is never the earliest.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("payload"))
    digest = F.sha1(F.col("payload").cast("binary"))
    repeated = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # A payload that very many pages share is met by several copies of its row.
    repeated = broadcast_if_small(repeated.where("n > 1 and first is not null").select("digest", "first"))
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = pages.withColumns({"digest": digest, "salt": F.pmod(F.hash("page_id"), F.lit(SALTS))}).join(
        salted, ["digest", "salt"], "left")
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    later = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return joined.select(urn("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
                         F.when(later, urn("first")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder`` and list the records read back from it."""
    records = read_archives(write_archives(page_records(pages), folder), split_bytes, payloads=False)
    page = lambda column: F.regexp_extract(column, r"(-?\d*)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def run_archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared folder and read it back."""
    return archive_pages(read_table(spark, base_dir, "pages"), job_dir(spark, "archives", fresh=True))


ship_with_tasks(__name__)
