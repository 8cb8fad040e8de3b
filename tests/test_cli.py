"""The command-line runner."""

import os

from crewlens.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert out == sorted(JOBS) and "weekly_headcount" in out


def test_runs_a_job_to_csv(spark, data_root, scratch):
    out = os.path.join(scratch, "drivers")
    assert main(["attrition_drivers", "--master", "local[2]", "--tables", os.path.join(data_root, "sf0.01"),
                 "--out", out, "--format", "csv"]) == 0
    written = spark.read.option("header", True).csv(out)
    assert written.columns[:2] == ["feature", "level"] and written.count() > 0
