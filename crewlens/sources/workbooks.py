"""Pay-review workbooks (``.xlsx``): the first sheet of each file, first row as header.

A workbook is a zip of XML parts, so each file is read whole: Spark lists the
files with ``binaryFile`` (one row per workbook, parallel across workbooks)
and a small tokenizer in ``mapInPandas`` turns the first sheet into text
cells aligned to the caller's column names.  Typing happens in Spark:
numbers and dates are cast per value, and a date column stored as a
spreadsheet serial number (days since 1899-12-30) is converted as well.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crewlens.workers import ship_with_tasks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def first_sheet_rows(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in names:
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels:
                if rel.get("Id") == first.get(_REL):
                    t = rel.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else "xl/" + t
        sheet = ET.fromstring(z.read(target))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells = {}
        for c in row.findall("m:c", _NS):
            match = _CELL.match(c.get("r", ""))
            col = _column_index(match.group(1)) if match else len(cells)
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif kind == "b" and v is not None:
                value = "true" if v.text == "1" else "false"
            else:
                value = v.text if v is not None else None
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _tokenize(columns: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, content in zip(batch["file_name"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [("" if h is None else str(h)) for h in rows[0]]
                position = {h: i for i, h in reversed(list(enumerate(header)))}
                index = [position.get(c) for c in columns]
                for n, row in enumerate(rows[1:], start=1):
                    cells = [row[i] if i is not None and i < len(row) else None for i in index]
                    if all(c is None or c == "" for c in cells):
                        continue
                    out.append((name, n, [None if c == "" else c for c in cells]))
            yield pd.DataFrame(out, columns=["file_name", "row_no", "cells"])

    return run


def _typed(cell, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        serial = cell.try_cast("double")
        return F.coalesce(F.date_add(F.lit("1899-12-30").cast("date"), F.floor(serial).cast("int")),
                          F.try_to_date(cell, "yyyy-MM-dd"))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return cell.try_cast("decimal(38,10)").try_cast(dtype)
    if isinstance(dtype, T.StringType):
        return cell
    return cell.try_cast(dtype)


def scan_xlsx(spark: SparkSession, pattern: str, schema: T.StructType, header_names: dict[str, str] | None = None) -> DataFrame:
    """Typed rows of the first sheet of every workbook matching ``pattern``.

    ``header_names`` maps a schema field to its header text in the workbook
    (default: the field name itself).  Header cells absent from a workbook
    give NULL.  Each row keeps its ``file_name``.
    """
    names = header_names or {}
    columns = [names.get(f.name, f.name) for f in schema.fields]
    files = spark.read.format("binaryFile").load(pattern).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"
    )
    cells = files.mapInPandas(_tokenize(columns), "file_name string, row_no long, cells array<string>")
    return cells.select(
        *[_typed(F.col("cells")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)],
        "file_name",
    )


ship_with_tasks(__name__)
