import os

import pytest
from pyspark.sql import functions as F

from crewlens.plans import loyalty, result_sql
from tests.oracle import assert_same_rows, duckdb_frame, rows_of


def _check_row_ids(df):
    stats = df.agg(F.count("*").alias("n"), F.min("row_id").alias("lo"), F.max("row_id").alias("hi"),
                   F.count_distinct("row_id").alias("d")).first()
    if stats["n"]:
        assert (stats["lo"], stats["hi"], stats["d"]) == (1, stats["n"], stats["n"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_award_report_rows_and_numbering(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = loyalty.run_loyalty_awards(spark, base).cache()
    _check_row_ids(got)
    assert_same_rows(got.drop("row_id"), duckdb_frame(base, result_sql("loyalty_award_rows")))


def test_award_refresh_replaces_and_is_idempotent(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    target = os.path.join(scratch, "awards")
    day = loyalty.latest_transaction_date(loyalty.Tables(spark, base).loyalty_txns)
    earlier = loyalty.refresh_loyalty_awards(spark, base, target, as_of="2025-01-20").count()
    first = loyalty.refresh_loyalty_awards(spark, base, target, as_of=day)
    rows1 = rows_of(first.drop("row_id").toPandas())
    second = loyalty.refresh_loyalty_awards(spark, base, target, as_of=day)
    _check_row_ids(second)
    rows2 = rows_of(second.drop("row_id").toPandas())
    assert rows1 == rows2
    want = duckdb_frame(base, result_sql("loyalty_award_rows"))
    assert len(rows2) == len(want)
    assert earlier >= 0


def test_award_points_count_each_matching_scan(spark):
    # made-up baskets, cards and identities for the test:
    # a 100-point basket with the award code scanned twice counts 200 points;
    # a basket 8 days old is outside the window, one 7 days old is inside
    txns = spark.createDataFrame(
        [(1, 10, "2025-02-22", "10:00:00", 100), (2, 10, "2025-02-15", "11:00:00", 5),
         (3, 10, "2025-02-14", "12:00:00", 7)],
        "pos_trans_id long, identity_id long, trans_dt string, drvd_trans_tm string, bskt_earn_pnt_qty long",
    ).withColumn("trans_dt", F.to_date("trans_dt"))
    scans = spark.createDataFrame(
        [(1, "19277", "2025-02-22"), (1, "19277", "2025-02-22"), (1, " 19277", "2025-02-22"),
         (2, "8727", "2025-02-15"), (3, "8727", "2025-02-14")],
        "pos_trans_id long, scan_cd string, trans_dt string",
    ).withColumn("trans_dt", F.to_date("trans_dt"))
    ids = spark.createDataFrame(
        [(10, 500, 900, "6033110000000000042")],
        "identity_id long, cons_wallt_id long, hse_hld_wallt_id long, identity_num string",
    )
    cards = spark.createDataFrame(
        [(7, "0000000000042"), (7, "0000000000042"), (8, "42")], "emple_id long, pco_card_num string"
    )
    got = loyalty.loyalty_awards(txns, scans, ids, cards, "2025-02-22")
    rows = sorted((r["trans_date_time"], r["points_award"], r["workday_id"]) for r in got.collect())
    assert rows == [("2025-02-15 11:00:00", 5, 7), ("2025-02-22 10:00:00", 200, 7)]


def test_readers_never_see_an_uncommitted_version(spark, scratch):
    from crewlens.sources import writers

    target = os.path.join(scratch, "table")
    writers.publish_version(spark.createDataFrame([(1,)], "x long"), target)
    # a later version whose write never committed (no _SUCCESS marker), made up for the test
    broken = os.path.join(target, "v=99999999999999999999")
    spark.createDataFrame([(2,), (3,)], "x long").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert [r["x"] for r in writers.read_current(spark, target).collect()] == [1]
    writers.publish_version(spark.createDataFrame([(4,)], "x long"), target)
    assert [r["x"] for r in writers.read_current(spark, target).collect()] == [4]


def test_replace_catalog_table(spark):
    from crewlens.sources import writers

    writers.replace_table(spark.createDataFrame([(1,), (2,)], "x long"), "crewlens_replace_check")
    writers.replace_table(spark.createDataFrame([(3,)], "x long"), "crewlens_replace_check")
    assert [r["x"] for r in spark.table("crewlens_replace_check").collect()] == [3]
