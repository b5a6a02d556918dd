"""Running SQL over DataFrames given names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Registers each DataFrame as a temporary view under its name, then runs ``sql``.

    A name already in use is rebound to the new DataFrame.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
