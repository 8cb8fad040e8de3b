"""Statement of staff award points per employee and fiscal period, kept current from a stream of baskets.

Daily reports overlap, and a basket that arrives late is in none of them.  The
statement credits every award basket once, in the period in which it was
loaded.  A micro-batch keeps its award baskets under its batch id, so a
retried batch replaces its own rows.  At the end of a run the statement is
worked out from all kept baskets and published as a whole; it does not depend
on the order of arrival or on where the stream was stopped.

Award baskets are a small part of all baskets: everything else is dropped
before it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.plans.award_audit import award_basket_ids, wallet_holders
from crewlens.sources.tables import Tables
from crewlens.sources.writers import path_exists, publish_version, read_current
from crewlens.streaming.sources import parquet_stream

REPORTED_DAYS = 7  # a basket loaded later than this after its purchase is in no daily report
BASKET_SCHEMA = "pos_trans_id long, identity_id long, trans_dt date, loaded_on date, points long"


def _keep_baskets(award_ids: DataFrame, kept_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        baskets = batch.join(award_ids, "pos_trans_id", "left_semi").distinct()
        baskets.write.mode("overwrite").parquet(f"{kept_dir}/batch_id={batch_id}")

    return write


def award_statement(baskets: DataFrame, holders: DataFrame, identities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Baskets and points per employee and fiscal period; every holder of the wallet is credited in full."""
    once = baskets.groupBy("pos_trans_id").agg(F.min(F.struct("loaded_on", "trans_dt", "identity_id", "points")).alias("_b")).select("_b.*")
    periods = F.broadcast(calendar.select(  # one row per day
        F.col("cal_dt").alias("loaded_on"), F.col("yr_num").cast("int").alias("year"), F.col("pd_of_yr_num").cast("int").alias("period")))
    points = F.coalesce("points", F.lit(0))
    late = F.datediff("loaded_on", "trans_dt") > REPORTED_DAYS
    per_wallet = (
        once.join(identities.select("identity_id", F.col("cons_wallt_id").alias("wallet_id")), "identity_id")
        .join(periods, "loaded_on", "left").groupBy("wallet_id", "year", "period")
        .agg(F.count(F.lit(1)).alias("n_baskets"), F.sum(points).alias("points"),
             F.sum(F.when(late, points).otherwise(F.lit(0))).alias("late_points"))
    )
    return per_wallet.join(holders, "wallet_id").groupBy("employee_id", "year", "period").agg(
        *[F.sum(c).alias(c) for c in ("n_baskets", "points", "late_points")])


def run_statement_stream(
    spark: SparkSession, txns_path: str, tables: Tables, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Add the baskets that have arrived since the last run and return the updated statement.

    ``work_dir`` holds the stream's checkpoint, the kept baskets and the
    published statement; call again with the same folder to go on.
    """
    kept_dir, table_dir = f"{work_dir}/baskets", f"{work_dir}/statement"
    award_ids = award_basket_ids(tables.loyalty_scans).persist()
    arriving = parquet_stream(spark, txns_path, tables.loyalty_txns.schema, max_files_per_trigger).select(
        "pos_trans_id", "identity_id", "trans_dt", F.to_date("rec_load_tms").alias("loaded_on"),
        F.col("bskt_earn_pnt_qty").cast("long").alias("points"))
    query = (
        arriving.writeStream.foreachBatch(_keep_baskets(award_ids, kept_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    award_ids.unpersist()
    kept = spark.read.schema(BASKET_SCHEMA).parquet(kept_dir) if path_exists(spark, kept_dir) else spark.createDataFrame([], BASKET_SCHEMA)
    holders = wallet_holders(tables.staff_cards, tables.loyalty_identities)
    publish_version(award_statement(kept, holders, tables.loyalty_identities, tables.fiscal_calendar), table_dir)
    return read_current(spark, table_dir)
