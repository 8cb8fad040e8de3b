"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.session import shared_dir
from crewlens.workers import ship_with_tasks

# A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Later steps neither recompute it nor lose it with an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """A settled ``df``, marked for broadcast when it has at most ``rows`` rows; larger ones join by shuffle."""
    df = settle(df)
    return F.broadcast(df) if df.count() <= rows else df


def unit_interval(*columns: Column | str) -> Column:
    """A repeatable random number in [0, 1) from the hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.col(column).cast("string")) % divisor


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; empty batches are skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = work(batch)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each string of an Arrow column; a null string is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


ship_with_tasks(__name__)
