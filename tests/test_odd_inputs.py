"""Inputs that once broke jobs; all rows are made up for the tests."""

import pytest

from crewlens.operators import woe
from crewlens.sources import files


@pytest.mark.parametrize("label", [0, 1])
def test_features_with_one_outcome_only(spark, label):
    rows = [("f", level, i, label) for i, level in enumerate("aab")]
    long = spark.createDataFrame(rows, "feature string, level string, ordinal int, y int")
    assert all(r["woe"] is None for r in woe.woe_table(long, "y").collect())
    quality = woe.binning_quality(long, "y").collect()
    assert [tuple(r)[1:] for r in quality] == [(None, None, None)]


def test_reordered_header_is_an_error(spark, scratch):
    spark.createDataFrame([("x", "1")], "b string, a string").write.option("header", True).csv(f"{scratch}/t")
    schema = spark.createDataFrame([], "a string, b string").schema
    with pytest.raises(Exception, match="(?i)header"):
        files.load_csv(spark, f"{scratch}/t", schema).collect()
