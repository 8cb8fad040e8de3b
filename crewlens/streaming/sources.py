"""Helpers for file-based streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_pattern(path: str) -> str:
    """A source pattern for ``path``: folders as they are, a single file as a one-file glob.

    The streaming file source takes a folder or a glob pattern but not a
    plain file path.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if "." in name and not any(ch in name for ch in "*?[{"):
        return f"{path.rstrip('/')[:-1]}[{name[-1]}]"
    return path


def parquet_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_pattern(path))
