"""Writing result tables.

* ``overwrite_table`` replaces a table in place.
* ``replace_partitions`` replaces only the partitions present in the new rows.
* ``append_table`` appends a load, partitioned by its report date.
* ``publish_version`` / ``read_current`` give readers an all-or-nothing
  replacement: each run writes a new version folder, and a version is only
  visible once Spark's job commit has written its ``_SUCCESS`` marker.  A
  reader always takes the newest committed version, so it never sees a
  half-written result, and a job never reads its own target as input.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions that ``df`` has rows for.

    Rows are rebalanced on the partition columns first: adaptive execution
    groups each partition's rows into few files and splits a partition that
    holds a large share of the rows over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """CSV export with a header line, ``"``-quoted, no index column."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in a folder (empty if it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _version_number(name: str) -> int:
    try:
        return int(name[2:])
    except ValueError:
        return -1


def _committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    names = sorted((n for n in list_children(spark, table_dir) if n.startswith("v=")), key=_version_number)
    return [n for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS")]


def publish_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table; it becomes current on commit.

    Version names sort by time, so a rerun always supersedes earlier runs.
    Earlier versions are left in place for rollback; prune them by policy.
    """
    spark = df.sparkSession
    existing = [n for n in list_children(spark, table_dir) if n.startswith("v=")]
    stamp = max([time.time_ns()] + [_version_number(n) + 1 for n in existing])
    path = f"{table_dir}/v={stamp:020d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = _committed_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a table written by ``publish_version``."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a catalog table with the rows of ``df`` (Parquet, managed by the catalog)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
