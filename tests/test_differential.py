"""Differential tests against pandas and NumPy on generated values (Hypothesis)."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crewlens.functions import bins
from crewlens.functions.columns import years_between

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-150, max_value=1100, allow_nan=False), st.sampled_from([-100.0, 0.2, 3.0, 80.0, 95.0, 1000.0])),
    min_size=1, max_size=40,
)


def _spark_labels(spark, binset, vals):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    return [r["b"] for r in df.select("i", binset.label("v").alias("b")).orderBy("i").collect()]


@SETTINGS
@given(vals=values)
def test_right_closed_bins_match_pandas_cut(spark, vals):
    for binset in (bins.ADJUSTMENT_BINS, bins.MARKET_RATIO_BINS, bins.SCENARIO_BINS):
        want = pd.cut(pd.Series(vals, dtype="float64"), list(binset.edges), right=True, labels=list(binset.labels))
        want = [None if pd.isna(x) else str(x) for x in want]
        assert _spark_labels(spark, binset, vals) == want


@SETTINGS
@given(vals=st.lists(st.one_of(st.none(), st.floats(min_value=-5, max_value=120, allow_nan=False)), min_size=1, max_size=40))
def test_left_closed_bins_match_pandas_cut(spark, vals):
    for binset in (bins.AGE_BINS, bins.TENURE_BINS, bins.BASE_PAY_BINS, bins.HOURS_BINS):
        want = pd.cut(pd.Series(vals, dtype="float64"), list(binset.edges), right=False, labels=list(binset.labels))
        want = [None if pd.isna(x) else str(x) for x in want]
        assert _spark_labels(spark, binset, vals) == want


@SETTINGS
@given(pairs=st.lists(st.tuples(st.dates(dt.date(1950, 1, 1), dt.date(2030, 12, 31)), st.dates(dt.date(1950, 1, 1), dt.date(2030, 12, 31))), min_size=1, max_size=30))
def test_years_between_matches_rule(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a date, b date")
    got = [r["y"] for r in df.select("i", years_between("a", "b").alias("y")).orderBy("i").collect()]
    want = [int(np.round((12 * (b.year - a.year) + b.month - a.month) / 12.0)) for a, b in pairs]
    assert got == want
