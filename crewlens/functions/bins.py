"""Fixed binning of numeric columns into labelled intervals.

``Bins.right`` gives intervals ``(lo, hi]`` and ``Bins.left`` gives ``[lo, hi)``.
A value outside the outer edges, NaN or NULL gets a NULL label, so each bin
set behaves like a cut with those edges rather than like ``Bucketizer`` (which
is left-closed only and raises when out of range).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fmt(x: float) -> str:
    return f"{x:g}"


@dataclass(frozen=True)
class Bins:
    edges: tuple[float, ...]
    labels: tuple[str, ...]
    closed: str = "right"

    def __post_init__(self):
        if len(self.labels) != len(self.edges) - 1:
            raise ValueError("need one label per interval")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("edges must ascend")
        if self.closed not in ("left", "right"):
            raise ValueError("closed is 'left' or 'right'")

    @classmethod
    def right(cls, edges, labels) -> Bins:
        return cls(tuple(edges), tuple(labels), "right")

    @classmethod
    def left(cls, edges, labels=None) -> Bins:
        """Left-closed bins; default labels ``' <e1'``, ``'a - b'``, ``'>e'``."""
        edges = tuple(edges)
        if labels is None:
            labels = [f" <{_fmt(edges[1])}"]
            labels += [f"{_fmt(a)} - {_fmt(b)}" for a, b in zip(edges[1:-2], edges[2:-1])]
            labels += [f">{_fmt(edges[-2])}"]
        return cls(edges, tuple(labels), "left")

    def label(self, c: Column | str) -> Column:
        """The label of the interval holding the value, or NULL."""
        v = F.col(c) if isinstance(c, str) else c
        v = F.when(~F.isnan(v), v)
        expr = None
        for lo, hi, name in zip(self.edges[:-1], self.edges[1:], self.labels):
            if self.closed == "right":
                cond = (v > F.lit(lo)) & (v <= F.lit(hi))
            else:
                cond = (v >= F.lit(lo)) & (v < F.lit(hi))
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr

    def ordinal(self, c: Column | str) -> Column:
        """0-based index of the interval holding the value, or NULL."""
        v = F.col(c) if isinstance(c, str) else c
        v = F.when(~F.isnan(v), v)
        expr = None
        for i, (lo, hi) in enumerate(zip(self.edges[:-1], self.edges[1:])):
            if self.closed == "right":
                cond = (v > F.lit(lo)) & (v <= F.lit(hi))
            else:
                cond = (v >= F.lit(lo)) & (v < F.lit(hi))
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr


# Pay-review bands (right-closed): market ratio %, adjustment % and scenario increase %.
MARKET_RATIO_BINS = Bins.right((-100, 80, 95, 130, 1000), ("<=80", "80-95", "95-130", ">130"))
ADJUSTMENT_BINS = Bins.right((-100, 0.2, 3, 1000), ("<=0.2", "0.2-3", ">3"))
SCENARIO_BINS = Bins.right((-100, 0.1, 3, 8, 1000), ("<=0.1", "0.1-3", "3-8", ">8"))

# Driver bins settled on by the attrition analysis (left-closed).
AGE_BINS = Bins.left((0, 25, 35, 50, 58, 100))
TENURE_BINS = Bins.left((0, 0.5, 2.5, 6.5, 10.5, 65))
BASE_PAY_BINS = Bins.left((0, 16, 18.2, 22.4, 24.8, 26, 40))
HOURS_BINS = Bins.left((0, 22, 38, 50))
