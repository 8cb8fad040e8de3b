"""Typed loading of delimited and JSON files, schemas from JSON, and guarded writes."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column types a schema file may name, and their Spark types.
SCHEMA_FILE_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
    "DATETIME": T.TimestampNTZType(),
    "TIMESTAMP": T.TimestampNTZType(),
}


def schema_from_fields(fields: list[dict]) -> T.StructType:
    """A schema from a list of ``{name, type, mode}`` entries (mode ``REQUIRED`` means not nullable)."""
    out = []
    for f in fields:
        kind = SCHEMA_FILE_TYPES.get(str(f["type"]).upper())
        if kind is None:
            raise ValueError(f"unsupported type {f['type']!r} for column {f['name']!r}")
        out.append(T.StructField(f["name"], kind, str(f.get("mode", "NULLABLE")).upper() != "REQUIRED"))
    return T.StructType(out)


def schema_from_json(spark: SparkSession, path: str) -> T.StructType:
    """Read a schema file (a JSON list of ``{name, type, mode}``) through Spark's file system."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return schema_from_fields(json.loads(text))


def load_csv(spark: SparkSession, pattern: str, schema: T.StructType, fail_fast: bool = True) -> DataFrame:
    """Typed load of many CSV files with one header line each; quoted line breaks allowed.

    A header whose names are not those of ``schema``, in their order, is an error.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
        .csv(pattern)
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exploratory CSV read with a header and types inferred from the whole file."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)


def load_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Load JSON lines, Parquet or CSV files (the format is a parameter)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.load(path)


def write_if_empty(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> bool:
    """Write only when the target holds no data yet; returns whether it wrote."""
    from crewlens.sources.writers import path_exists

    spark = df.sparkSession
    if path_exists(spark, path) and not spark.read.format(fmt).load(path).isEmpty():
        return False
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def write_report(df: DataFrame, path: str, by: list[str] | None = None, fmt: str = "csv") -> None:
    """Export a report table as CSV (with header) or Parquet, optionally one folder per value of ``by``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if by:
        writer = writer.partitionBy(*by)
    writer.save(path)
