"""Shipping Python task code to executors.

Functions run inside ``mapInPandas`` or ``applyInPandasWithState`` are pickled
by value, so executors need neither this package installed nor a zip of it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
