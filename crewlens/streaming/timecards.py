"""Each employee's latest punched date and its department codes, kept current from a stream.

Each micro-batch is first reduced to its distinct (employee, date, code)
rows, which combine before the shuffle: an id that holds a large share of all
punches leaves only a few rows.  These are merged into the stored table, which
keeps the rows of each employee's latest date.  A late row for an older date
changes nothing, a row for the latest date adds its code, and a row for a
newer date replaces the codes.  Merging a batch twice gives the same table, so
a retried batch does no harm.

Every batch publishes a new version of the table.  A read takes the newest one
and never looks at earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.columns import path_category
from crewlens.sources.writers import current_version, publish_version
from crewlens.streaming.sources import parquet_stream

TABLE_SCHEMA = "emple_id long, appl_dt date, category int"


def latest_codes(rows: DataFrame) -> DataFrame:
    """The distinct codes of each employee's latest date; rows without an employee or a date are left out."""
    known = rows.where("emple_id is not null and appl_dt is not null").select("emple_id", "appl_dt", "category").distinct()
    latest = F.max("appl_dt").over(Window.partitionBy("emple_id"))
    return known.withColumn("_latest", latest).where("appl_dt = _latest").drop("_latest")


def _merge_into(table_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = latest_timecards_table(batch.sparkSession, table_dir)
        publish_version(latest_codes(batch.distinct().unionByName(stored)), table_dir)

    return merge


def run_timecard_stream(
    spark: SparkSession,
    timecards_path: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
):
    """Merge every timecard file not yet seen by this checkpoint into the table, then stop."""
    schema = spark.read.parquet(timecards_path).schema
    stream = parquet_stream(spark, timecards_path, schema, max_files_per_trigger)
    coded = stream.select(
        F.col("emple_id").cast("long").alias("emple_id"), "appl_dt", path_category("bus_strc_path_desc").alias("category")
    )
    query = (
        coded.writeStream.foreachBatch(_merge_into(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_timecards_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of the table; no rows before the first batch."""
    path = current_version(spark, table_dir)
    return spark.read.schema(TABLE_SCHEMA).parquet(path) if path else spark.createDataFrame([], TABLE_SCHEMA)
