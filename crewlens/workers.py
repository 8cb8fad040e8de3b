"""Code that runs inside Python tasks travels with the tasks.

The few steps that need Python on the executors (export tokenizing, the
per-feature bin merge, per-employee stream state) live in modules whose
functions use only their own module, the standard library and pandas.  Those
modules are registered to be pickled by value, so executors need pandas but
not this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
