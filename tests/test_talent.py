"""Talent metrics chain against a pandas computation of the same definitions."""

import os

import pandas as pd
import pytest

from crewlens.plans import talent
from crewlens.plans.headcount import headcount_latest_load
from crewlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_talent_metrics_match_pandas(spark, data_root, folder, scratch):
    base = os.path.join(data_root, folder)
    got = talent.run_talent_metrics(spark, base, target_dir=scratch).toPandas()
    rows = headcount_latest_load(Tables(spark, base).headcount).toPandas()
    rows = rows[rows["active_status"].str.strip().str.lower() == "yes"].copy()
    level = rows["cch_level_03"].str.strip().str.lower()
    rows["segment"] = "sdm"
    rows.loc[level == "retail", "segment"] = "retail"
    rows.loc[level == "distribution center", "segment"] = "dc"
    rows.loc[rows["store_support_colleague"] == "Yes", "segment"] = "sdm"
    for seg in ["dc", "retail", "sdm"]:
        part = rows[rows["segment"] == seg]
        dates = sorted(part["report_effective_date"].unique())
        people = {d: set(part.loc[part["report_effective_date"] == d, "employee_id"]) for d in dates}
        for i, d in enumerate(dates):
            row = got[(got["segment"] == seg) & (got["report_date"] == d)].iloc[0]
            assert row["headcount"] == len(people[d])
            if i == 0:
                assert pd.isna(row["joiners"]) and pd.isna(row["leavers"])
            else:
                assert row["joiners"] == len(people[d] - people[dates[i - 1]])
                assert row["leavers"] == len(people[dates[i - 1]] - people[d])
    for d in got["report_date"].unique():
        total = got[(got["segment"] == "all") & (got["report_date"] == d)].iloc[0]
        assert total["headcount"] == rows.loc[rows["report_effective_date"] == d, "employee_id"].nunique()


def test_all_segments_match_pandas(spark, sf_dir, scratch):
    got = talent.run_talent_metrics(spark, sf_dir, target_dir=scratch).where("segment = 'all'").toPandas().set_index("report_date")
    rows = headcount_latest_load(Tables(spark, sf_dir).headcount).toPandas()
    rows = rows[rows["active_status"].str.strip().str.lower() == "yes"]
    days = (pd.to_datetime(rows["report_effective_date"]) - pd.to_datetime(rows["hire_date"])).dt.days
    tenure = (days / 365.25).groupby(rows["report_effective_date"]).mean()
    part_time = (rows["time_type"].str.strip().str.lower() == "part time").groupby(rows["report_effective_date"]).mean()
    for day in tenure.index:
        assert abs(got.loc[day, "mean_tenure_years"] - tenure[day]) < 1e-9
        assert abs(got.loc[day, "part_time_share"] - part_time[day]) < 1e-9
