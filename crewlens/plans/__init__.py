"""End-to-end jobs: headcount, loyalty, HR data quality, attrition and compensation reports.

Each job module has DataFrame-in, DataFrame-out functions, plus ``run_*``
functions that read the source tables from a base folder.  Next to a module,
``<query>.sql`` files state in plain SQL (DuckDB dialect) what a query
returns; the test suite runs both and compares them.
"""

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of what query ``name`` returns."""
    return (resources.files(__package__) / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
