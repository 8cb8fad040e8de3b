"""Workbook reading on a workbook written here (made-up rows for the test)."""

import datetime as dt
import os
import zipfile

from pyspark.sql import types as T

from crewlens.sources.workbooks import first_sheet_rows, scan_xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_workbook(path, shared, sheet_rows):
    cells_xml = []
    for r, row in enumerate(sheet_rows, start=1):
        cs = "".join(f'<c r="{ref}{r}"{attrs}>{body}</c>' for ref, attrs, body in row)
        cells_xml.append(f'<row r="{r}">{cs}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="Feb" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="rId1" Target="worksheets/data.xml"/></Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')


def test_first_sheet_with_shared_inline_sparse_and_dates(spark, scratch):
    shared = ["Employee ID", "Grade", "Hire Date", "Salary", "Hourly 3"]
    rows = [
        [("A", ' t="s"', "<v>0</v>"), ("B", ' t="s"', "<v>1</v>"), ("C", ' t="s"', "<v>2</v>"), ("D", ' t="s"', "<v>3</v>")],
        [("A", "", "<v>101</v>"), ("B", ' t="s"', "<v>4</v>"), ("C", "", "<v>45292</v>"), ("D", "", "<v>52000.5</v>")],
        [("A", "", "<v>102.0</v>"), ("D", "", "<v>48000</v>")],
        [("A", "", "<v>103</v>"), ("B", ' t="inlineStr"', "<is><t>Salaried 1</t></is>"), ("C", ' t="str"', "<v>2024-02-03</v>")],
    ]
    folder = os.path.join(scratch, "wb")
    os.makedirs(folder)
    _write_workbook(os.path.join(folder, "feb.xlsx"), shared, rows)
    assert first_sheet_rows(open(os.path.join(folder, "feb.xlsx"), "rb").read())[2] == ["102.0", None, None, "48000"]
    schema = T.StructType([
        T.StructField("employee_id", T.LongType()), T.StructField("grade", T.StringType()),
        T.StructField("hire_date", T.DateType()), T.StructField("current_salary", T.DoubleType()),
    ])
    got = scan_xlsx(spark, folder + "/*.xlsx", schema, {
        "employee_id": "Employee ID", "grade": "Grade", "hire_date": "Hire Date", "current_salary": "Salary",
    }).orderBy("employee_id").collect()
    assert [tuple(r)[:4] for r in got] == [
        (101, "Hourly 3", dt.date(2024, 1, 1), 52000.5),
        (102, None, None, 48000.0),
        (103, "Salaried 1", dt.date(2024, 2, 3), None),
    ]
    assert {r["file_name"] for r in got} == {"feb.xlsx"}
