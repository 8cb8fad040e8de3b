"""Streaming jobs: final tables equal the batch statement, whatever the arrival order and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from crewlens.plans import headcount, loyalty, result_sql
from crewlens.streaming.awards import award_points_table, run_award_stream
from crewlens.streaming.timecards import latest_timecards_table, run_timecard_stream
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_award_stream_matches_sql(spark, data_root, folder, scratch):
    base = os.path.join(data_root, folder)
    got = loyalty.run_award_points_by_day(spark, base, work_dir=scratch)
    assert_same_rows(got, duckdb_frame(base, result_sql("award_points_by_day")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timecard_stream_matches_sql(spark, data_root, folder, scratch):
    base = os.path.join(data_root, folder)
    got = headcount.run_timecard_latest_stream(spark, base, work_dir=scratch)
    assert_same_rows(got, duckdb_frame(base, result_sql("timecard_latest_stream")))


def _split_files(df, folder, key, parts):
    """Write ``df`` as several files, one per slice of ``key`` (in that order)."""
    bounds = df.select(F.percentile_approx(key, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= F.lit(edges[i + 1]))
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def test_award_stream_restarts_in_any_order(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    scans = spark.read.parquet(f"{base}/loyalty_scans.parquet")
    txns = spark.read.parquet(f"{base}/loyalty_txns.parquet")
    paths = _split_files(scans, os.path.join(scratch, "parts"), "pos_trans_id", 4)
    landing, state, ckpt = (os.path.join(scratch, d) for d in ("landing", "state", "ckpt"))
    # the newest baskets arrive first, then the rest after a restart
    _feed(paths[2:], landing)
    run_award_stream(spark, landing, txns, state, ckpt, max_files_per_trigger=1)
    _feed(paths[:2], landing)
    run_award_stream(spark, landing, txns, state, ckpt, max_files_per_trigger=1)
    run_award_stream(spark, landing, txns, state, ckpt)
    assert_same_rows(award_points_table(spark, state), duckdb_frame(base, result_sql("award_points_by_day")))


def test_timecard_stream_late_rows_and_restart(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    cards = spark.read.parquet(f"{base}/timecards.parquet")
    paths = _split_files(cards, os.path.join(scratch, "parts"), "rec_load_tms", 5)
    landing, log, ckpt = (os.path.join(scratch, d) for d in ("landing", "log", "ckpt"))
    _feed(paths[:3], landing)
    run_timecard_stream(spark, landing, log, ckpt, max_files_per_trigger=1)
    _feed(paths[3:], landing)
    run_timecard_stream(spark, landing, log, ckpt, max_files_per_trigger=1)
    assert_same_rows(latest_timecards_table(spark, log), duckdb_frame(base, result_sql("timecard_latest_stream")))


def test_timecard_state_rules(spark, scratch):
    # made-up punches: a late row for an older date changes nothing,
    # a row for the latest date adds its code, a newer date replaces the codes
    rows1 = [(1, "2025-02-10", "a/dc/4Fr/x"), (1, "2025-02-09", "a/dc/1Gr/x"), (2, "2025-02-01", None)]
    rows2 = [(1, "2025-02-08", "a/dc/3Rp/x"), (1, "2025-02-10", "a/dc/Xx/x"), (2, "2025-02-03", "a/dc/7Bk/x")]
    landing, log, ckpt = (os.path.join(scratch, d) for d in ("landing", "log", "ckpt"))
    schema = "emple_id long, appl_dt string, bus_strc_path_desc string"
    for i, rows in enumerate([rows1, rows2]):
        df = spark.createDataFrame(rows, schema).withColumn("appl_dt", F.to_date("appl_dt"))
        df.coalesce(1).write.parquet(os.path.join(scratch, f"p{i}"))
        _feed([os.path.join(scratch, f"p{i}")], landing)
        run_timecard_stream(spark, landing, log, ckpt)
    got = {(r["emple_id"], str(r["appl_dt"]), r["category"]) for r in latest_timecards_table(spark, log).collect()}
    assert got == {(1, "2025-02-10", 4), (1, "2025-02-10", None), (2, "2025-02-03", 7)}


def test_award_scans_may_arrive_before_their_baskets(spark, scratch):
    # made-up scans and baskets: basket 2 becomes known after its scan, basket 1 is delivered twice
    scans = spark.createDataFrame([(1, "19277"), (2, "19277"), (2, "1")], "pos_trans_id long, scan_cd string")
    scans.coalesce(1).write.parquet(os.path.join(scratch, "scans"))
    landing, state, ckpt = (os.path.join(scratch, d) for d in ("landing", "state", "ckpt"))
    _feed([os.path.join(scratch, "scans")], landing)
    known = [(1, 5)], [(1, 5), (2, 7)], [(1, 5), (2, 7), (1, 5)]
    expected = (1, 1, 5), (2, 2, 12), (3, 2, 17)
    for rows, want in zip(known, expected, strict=True):
        txns = spark.createDataFrame(rows, "pos_trans_id long, bskt_earn_pnt_qty long").withColumn("trans_dt", F.to_date(F.lit("2025-02-10")))
        run_award_stream(spark, landing, txns, state, ckpt)
        assert [tuple(r)[2:] for r in award_points_table(spark, state).collect()] == [want]


def test_award_stream_without_award_scans_is_empty(spark, scratch):
    # made-up scan of another product
    spark.createDataFrame([(1, "1")], "pos_trans_id long, scan_cd string").write.parquet(os.path.join(scratch, "scans"))
    txns = spark.createDataFrame([], "pos_trans_id long, bskt_earn_pnt_qty long, trans_dt date")
    state = os.path.join(scratch, "state")
    run_award_stream(spark, os.path.join(scratch, "scans"), txns, state, os.path.join(scratch, "ckpt"))
    assert award_points_table(spark, state).count() == 0
