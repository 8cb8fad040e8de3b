"""Column expressions used across the jobs.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
runs inside whole-stage code generation.  None of it is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_flag(c: ColumnOrName) -> Column:
    """1 when the value is exactly ``'Yes'``; 0 for anything else, NULL included."""
    return F.when(_col(c) == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def path_category(path: ColumnOrName) -> Column:
    """Department code of a business-structure path.

    The first character of the second-to-last ``/`` segment, as an integer,
    or NULL when the path is NULL, has fewer than two segments, the segment
    is empty or that character is not a digit.
    """
    parts = F.split(_col(path), "/")
    segment = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    first = F.substring(segment, 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int"))


# Department labels of the weekly report, by department code; every other
# digit is perishables, a missing code is "Not applicable".
DEPARTMENT_LABELS = {1: "Grocery", 3: "Repack", 4: "Frozen"}
PERISHABLE_LABEL = "Perishable"
NOT_APPLICABLE = "Not applicable"


def department_label(code: ColumnOrName) -> Column:
    """Department category of a code (see ``DEPARTMENT_LABELS``)."""
    c = _col(code)
    expr = F.when(c.isNull(), F.lit(NOT_APPLICABLE))
    for value, label in DEPARTMENT_LABELS.items():
        expr = expr.when(c == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(PERISHABLE_LABEL))


def trim_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_token(c: ColumnOrName, token: str) -> Column:
    """Remove a literal token everywhere in the text, then trim whitespace."""
    return trim_whitespace(F.replace(_col(c), F.lit(token), F.lit("")))


def normalize_text(c: ColumnOrName) -> Column:
    """Lower-case, trim, and collapse inner whitespace runs to one space; NULL stays NULL."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def years_between(start: ColumnOrName, ref: ColumnOrName) -> Column:
    """Whole years from ``start`` to ``ref`` by months, days ignored, rounded half to even."""
    s, r = _col(start), _col(ref)
    months = (F.year(r) - F.year(s)) * 12 + (F.month(r) - F.month(s))
    return F.bround(months / F.lit(12.0), 0).cast("int")


def later_than(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True when ``a`` is after ``b``; a missing side gives false."""
    return F.coalesce(_col(a) > _col(b), F.lit(False))


def ratio_pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den * 100``; NULL when the divisor is 0 or NULL."""
    d = _col(den)
    return F.when(d != F.lit(0), _col(num) / d * F.lit(100.0))


def concat_datetime(d: ColumnOrName, t: ColumnOrName) -> Column:
    """Date as ``yyyy-MM-dd``, a space, then the time text; NULL if either is NULL."""
    return F.concat(F.date_format(_col(d), "yyyy-MM-dd"), F.lit(" "), _col(t))


def recode(c: ColumnOrName, mapping: Mapping) -> Column:
    """Look a value up in a literal mapping; unmapped values give NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def quantile_band(position: ColumnOrName, n: ColumnOrName, k: int = 5) -> Column:
    """Band 0..k-1 of a 0-based row position among ``n`` rows, cut by position.

    ``max(0, floor((k*i + n - 2) / (n - 1)) - 1)``, and 0 when n = 1.  Cutting by
    position (not by value) splits tied values across bands, as a quantile cut
    of sorted rows does.
    """
    i, total = _col(position).cast("long"), _col(n).cast("long")
    raw = F.floor((F.lit(k) * i + total - F.lit(2)) / (total - F.lit(1))) - F.lit(1)
    return F.when(total <= F.lit(1), F.lit(0)).otherwise(F.greatest(F.lit(0), raw)).cast("int")


HOURLY_ANNUAL_FACTOR = 280  # multiplier from an hourly market reference to an annual one


def annualize(rate: ColumnOrName, grade: ColumnOrName, factor: float = HOURLY_ANNUAL_FACTOR) -> Column:
    """Annual figure of a market reference: ``rate * factor`` when the grade is hourly.

    A grade is hourly when its text contains ``Hourly``; a missing grade is
    not hourly, so its rate is kept as it is.
    """
    g = _col(grade)
    return F.when(F.coalesce(g.contains("Hourly"), F.lit(False)), _col(rate) * F.lit(factor)).otherwise(_col(rate))


def reference_years(as_of: ColumnOrName | None = None) -> list[Column]:
    """The report day (default today), its year and the two years before, as columns."""
    day = F.current_date() if as_of is None else _col(as_of).cast("date")
    year = F.year(day)
    return [day.alias("as_of"), year.alias("year"), (year - 1).alias("prior_year"), (year - 2).alias("two_years_back")]
