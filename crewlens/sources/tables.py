"""Named source tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of the workforce data, by name.
TABLES = (
    "headcount",
    "hc_export_lines",
    "timecards",
    "fiscal_calendar",
    "loyalty_txns",
    "loyalty_scans",
    "loyalty_identities",
    "staff_cards",
    "people",
    "pay_review_prior",
    "pay_review_current",
    "unit_rosters",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).people``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
