"""Daily award-code activity fed by a stream of scanned items.

Each micro-batch is reduced to the number of scans per (basket, award code)
and written under its batch id, so a retried batch overwrites its own rows.
Scans are kept whether or not their basket is known yet.  At the end of a run
the kept scans are joined once to the baskets known by then, and the result is
published as a new version of the activity table.  It therefore does not
depend on how rows were split into batches, nor on whether a scan or its
basket arrived first.

No watermark is set: a watermark would drop scans that arrive after it, and
every scan must count however late it comes.  What grows is one row per
basket, award code and batch, far fewer than the scans of all items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.plans.loyalty import AWARD_CODES
from crewlens.sources.writers import path_exists, publish_version, read_current
from crewlens.streaming.sources import parquet_stream


def _keep_scans(state_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("pos_trans_id", "scan_cd").agg(F.count(F.lit(1)).alias("n_scans"))
        counts.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")

    return write


def award_activity(kept: DataFrame, txns: DataFrame) -> DataFrame:
    """Scans, baskets and points per transaction date and code of the scans whose basket is known."""
    scans = kept.groupBy("pos_trans_id", "scan_cd").agg(F.sum("n_scans").alias("n_scans"))
    baskets = txns.select("pos_trans_id", "trans_dt", "bskt_earn_pnt_qty")
    return scans.join(baskets, "pos_trans_id").groupBy("trans_dt", "scan_cd").agg(
        F.sum("n_scans").cast("long").alias("n_scans"),
        F.count_distinct("pos_trans_id").alias("n_baskets"),
        F.sum(F.col("bskt_earn_pnt_qty") * F.col("n_scans")).cast("long").alias("points"),
    )


def run_award_stream(
    spark: SparkSession,
    scans_path: str,
    txns: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    table_dir: str | None = None,
):
    """Keep the award scans of every file not yet seen by this checkpoint, then publish the activity table.

    Scans go to ``state_dir``, the table to ``table_dir`` (default ``state_dir + '_table'``).
    """
    scans_schema = spark.read.parquet(scans_path).schema
    scans = parquet_stream(spark, scans_path, scans_schema, max_files_per_trigger)
    awards = scans.where(F.col("scan_cd").isin(*AWARD_CODES)).select("pos_trans_id", "scan_cd")
    query = (
        awards.writeStream.foreachBatch(_keep_scans(state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = awards.schema.add("n_scans", "long")
    kept = spark.read.schema(schema).parquet(state_dir) if path_exists(spark, state_dir) else spark.createDataFrame([], schema)
    publish_version(award_activity(kept, txns), table_dir or f"{state_dir.rstrip('/')}_table")
    return query


def award_points_table(spark: SparkSession, state_dir: str, table_dir: str | None = None) -> DataFrame:
    """The activity table as the last run left it."""
    return read_current(spark, table_dir or f"{state_dir.rstrip('/')}_table").select(
        "trans_dt", "scan_cd", "n_scans", "n_baskets", "points")
