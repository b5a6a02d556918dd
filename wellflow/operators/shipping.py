"""Sending Python task code to executors with the task itself.

Functions run by ``applyInPandas`` and ``mapInPandas`` are pickled by value,
so executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
