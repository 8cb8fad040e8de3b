"""General frame steps and file sources on small rows built here (all made up for the test)."""

import json
import os

import pytest
from pyspark.sql import functions as F

from crewlens.operators import frames
from crewlens.sources import files


def test_drop_columns_is_strict(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert frames.drop_columns(df, ["y"]).columns == ["x"]
    with pytest.raises(KeyError):
        frames.drop_columns(df, ["z"])


def test_normalize_headers_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`CCH - Level 03` int, `On Leave?` int")
    assert frames.normalize_headers(df).columns == ["cch_level_03", "on_leave"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int")
    with pytest.raises(ValueError):
        frames.normalize_headers(clash)


def test_coerce_types_counts_failures(spark):
    df = spark.createDataFrame([("12.0", "2025-01-02"), ("x", "bad"), ("12.5", None), (None, None)], "id string, d string")
    out, report = frames.coerce_types(df, {"id": "bigint", "d": "date", "absent": "int"})
    assert [r["id"] for r in out.collect()] == [12, None, None, None]
    assert {r["column_name"]: r["failures"] for r in report.collect()} == {"id": 2, "d": 1}


def test_exclude_value_keeps_missing(spark):
    df = spark.createDataFrame([(None,), ("Voluntary",), ("Involuntary",)], "c string")
    kept = [r["c"] for r in df.where(frames.exclude_value("c", "Involuntary")).collect()]
    assert sorted(kept, key=str) == sorted([None, "Voluntary"], key=str)


def test_join_with_suffixes(spark):
    a = spark.createDataFrame([(1, 10.0)], "id int, rate double")
    b = spark.createDataFrame([(1, 11.0)], "id int, rate double")
    assert frames.join_with_suffixes(a, b, ["id"]).columns == ["id", "rate_x", "rate_y"]


def test_melt_and_union(spark):
    df = spark.createDataFrame([(1, "a", 2)], "id int, g string, n int")
    long = frames.melt(df, ["id"], ["g", "n"]).collect()
    assert sorted((r["Attribute"], r["Category"]) for r in long) == [("g", "a"), ("n", "2")]
    u = frames.union_all([df, df.select("id")])
    assert u.count() == 2 and u.columns == ["id", "g", "n"]


def test_dense_counts_keep_empty_cells(spark):
    df = spark.createDataFrame([("B1", 0, "x"), ("B1", 0, "x"), ("B2", 1, "y")], "board string, rank int, band string")
    out = {(r["board"], r["rank"], r["band"]): r["n"] for r in frames.dense_counts(df, ["board", "rank", "band"], {"rank": [0, 1], "band": ["x", "y"]}).collect()}
    assert len(out) == 8
    assert out[("B1", 0, "x")] == 2 and out[("B2", 1, "y")] == 1 and out[("B2", 0, "x")] == 0


def test_woe_encode_and_drop_non_finite(spark):
    table = spark.createDataFrame([("g", "a", 0.4), ("g", "b", -0.2)], "feature string, level string, woe double")
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "g string")
    enc = frames.woe_encode(df, table, ["g"])
    got = {r["g"]: r["g_woe"] for r in enc.collect()}
    assert got == {"a": 0.4, "b": -0.2, "c": None}
    assert frames.drop_non_finite(enc, ["g_woe"]).count() == 2


def test_score_curve_positions(spark):
    df = spark.createDataFrame([(1, 0.2), (2, 0.9), (3, 0.2)], "id int, s double")
    got = [(r["id"], r["position"]) for r in frames.score_curve(df, "s", "id").orderBy("position").collect()]
    assert got == [(2, 0), (1, 1), (3, 2)]


def test_schema_file_and_csv_round_trip(spark, scratch):
    schema_path = os.path.join(scratch, "schema.json")
    with open(schema_path, "w") as f:
        json.dump([{"name": "employee_id", "type": "INTEGER", "mode": "REQUIRED"},
                   {"name": "note", "type": "STRING"}, {"name": "day", "type": "DATE"}], f)
    schema = files.schema_from_json(spark, schema_path)
    assert schema.simpleString() == "struct<employee_id:bigint,note:string,day:date>"
    df = spark.createDataFrame([(1, 'a "quoted",\nvalue', "2025-01-04"), (2, None, None)], "employee_id long, note string, day string")
    df = df.withColumn("day", F.to_date("day"))
    out = os.path.join(scratch, "csv")
    files.write_report(df, out)
    back = files.load_csv(spark, out + "/*.csv", schema).orderBy("employee_id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("employee_id").collect()]


def test_write_if_empty_and_load_files(spark, scratch):
    df = spark.createDataFrame([(1,)], "x long")
    path = os.path.join(scratch, "t")
    assert files.write_if_empty(df, path, fmt="json") is True
    assert files.write_if_empty(df, path, fmt="json") is False
    assert files.load_files(spark, path, "json").count() == 1
