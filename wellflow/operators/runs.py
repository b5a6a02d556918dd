"""Consecutive runs ("gaps and islands") within ordered groups.

A run is a maximal stretch of consecutive rows, in a given order, that share
a value. It is found with one window: a row starts a run when its value
differs from the previous row's, and a running count of starts numbers the
runs. One shuffle on the group key, one sort, no self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_runs(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                run_col: str = "run") -> DataFrame:
    """Adds ``run_col``: the 1-based number of the run each row belongs to."""
    w = Window.partitionBy(*group).orderBy(*order)
    prev = F.lag(F.col(value)).over(w)
    first = F.row_number().over(w) == 1
    # Nulls compare equal, so a stretch of missing values is one run.
    starts = F.when(first, 1).when(prev.eqNullSafe(F.col(value)), 0).otherwise(1)
    return (df.withColumn("_start", starts)
            .withColumn(run_col, F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_start"))
