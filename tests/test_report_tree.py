"""Report jobs reading a folder tree of report files."""

from __future__ import annotations

import os

from wellflow.operators import reports as R
from wellflow.views import query_views


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_query_views_rebinds_names(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(5,)], "x int")
    assert query_views(spark, {"t": a}, "SELECT count(*) AS n FROM t").first().n == 2
    assert query_views(spark, {"t": b}, "SELECT sum(x) AS s FROM t").first().s == 5
