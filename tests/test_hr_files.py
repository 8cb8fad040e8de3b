"""Raw HR inputs with display-name headers (all rows made up for the test)."""

import datetime as dt
import os

from crewlens.plans.attrition import attrition_cohort
from crewlens.sources import hr_files
from tests.test_workbooks import _write_workbook


def test_people_export_to_people_table(spark, scratch):
    path = os.path.join(scratch, "people.csv")
    headers = list(hr_files.PEOPLE_COLUMNS)
    row = {h: "" for h in headers}
    row.update({"ID - Win": "101", "Hire Date": "2019-03-04", "Date of Birth": "6/30/1990",
                "Terminated": "Yes", "Termination Category": "Voluntary", "Job Functions": "Supply, Chain",
                "Total Base Pay - Amount": "21.5", "Scheduled Weekly Hours": "oops"})
    with open(path, "w") as f:
        f.write(",".join(f'"{h}"' for h in headers) + "\n")
        f.write(",".join(f'"{row[h]}"' for h in headers) + "\n")
    people = hr_files.load_people_exports(spark, path)
    assert people.columns == [name for name, _ in hr_files.PEOPLE_COLUMNS.values()]
    r = people.first()
    assert (r["id_win"], r["hire_date"], r["date_of_birth"]) == (101, dt.date(2019, 3, 4), dt.date(1990, 6, 30))
    assert (r["job_functions"], r["total_base_pay_amount"], r["scheduled_weekly_hours"], r["meal_flag"]) == ("Supply, Chain", 21.5, None, None)


def test_columns_are_matched_by_header_in_each_file(spark, scratch):
    titles = list(hr_files.PEOPLE_COLUMNS)
    for name, order, winner in (("a.csv", titles, "7"), ("b.csv", titles[::-1], "8"), ("c.csv", ["Gender", "ID - Win"], "9")):
        row = {"ID - Win": winner, "Gender": "Female", "Hire Date": "N/A" if winner == "8" else "2020-02-29",
               "Scheduled Weekly Hours": "37,5", "Job Functions": ' two\nlines, "quoted" '}
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(",".join(f'"{t}"' for t in order) + "\n")
            f.write(",".join('"' + row.get(t, "").replace('"', '""') + '"' for t in order))
    report = os.path.join(scratch, "report")
    rows = {r["id_win"]: r for r in hr_files.load_people_exports(spark, scratch + "/*.csv", report).collect()}
    assert {k: (r["gender"], r["hire_date"]) for k, r in rows.items()} == {
        7: ("Female", dt.date(2020, 2, 29)), 8: ("Female", None), 9: ("Female", None)}
    assert [rows[k]["job_functions"] for k in (7, 8, 9)] == [' two\nlines, "quoted" ', ' two\nlines, "quoted" ', None]
    bad = {(r["path"][-5:], r["column_name"]): r["n_unreadable"] for r in spark.read.parquet(report).collect()}
    assert {k: n for k, n in bad.items() if n} == {
        ("a.csv", "scheduled_weekly_hours"): 1, ("b.csv", "scheduled_weekly_hours"): 1, ("b.csv", "hire_date"): 1}


def test_prior_workbook_feeds_the_cohort(spark, scratch):
    headers = list(hr_files.PRIOR_COLUMNS)
    shared = headers + ["Hourly 3", "Yes"]
    letters = [chr(65 + i) for i in range(len(headers))]
    header_row = [(c, ' t="s"', f"<v>{i}</v>") for i, c in enumerate(letters)]
    values = {"Employee ID": "101", "Grade": ("s", len(headers)), "Hot Skill": ("s", len(headers) + 1),
              "Final EIB Annualized Salary": "95000", "Market reference annualized": "100000",
              "Adjustment_Diff": "0.025", "Received Adjustment?": "1"}
    data_row = []
    for c, h in zip(letters, headers):
        v = values.get(h)
        if isinstance(v, tuple):
            data_row.append((c, ' t="s"', f"<v>{v[1]}</v>"))
        elif v is not None:
            data_row.append((c, "", f"<v>{v}</v>"))
    folder = os.path.join(scratch, "wb")
    os.makedirs(folder)
    _write_workbook(os.path.join(folder, "feb.xlsx"), shared, [header_row, data_row])
    prior = hr_files.load_pay_review_prior(spark, folder + "/*.xlsx")
    assert prior.columns == [name for name, _ in hr_files.PRIOR_COLUMNS.values()]
    people = spark.createDataFrame([], "id_win long, terminated string, hire_date date, termination_date date, termination_category string")
    row = attrition_cohort(prior, people).first()
    assert (row["employee_id"], row["grade"], row["hot_skill"], row["received_adjustment"]) == (101, "Hourly 3", 1, 1)
    assert abs(row["final_market_ratio"] - 95.0) < 1e-9
