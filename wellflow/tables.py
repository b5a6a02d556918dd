"""Loading the raw state extracts by name.

Each table is one Parquet dataset ``<root>/<name>.parquet``. State extracts
keep every column as text, as in the delimited files they come from; the two
Texas tables are typed database snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WELL_TABLES = (
    "nd_production",
    "nd_well_index",
    "mt_well_production",
    "mt_lease_production",
    "mt_well_data",
    "mt_well_search",
    "mt_well_surface",
    "tx_lease_cycle",
    "tx_well_completion",
    "report_files",
)

#: Extracts of the states that keep their own layouts.
STATE_TABLES = ("ak_well_master", "ak_well_production", "ca_gas_wells", "ca_gas_production", "nm_wells", "nm_county_production")


def table_path(root: str, name: str) -> str:
    """The path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


_counts: dict[str, Observation] = {}


def counted(df: DataFrame, name: str) -> DataFrame:
    """``df``, whose rows are counted while its result is written or collected, without a pass of their own.

    ``row_count(name)`` then gives their number.
    """
    _counts[name] = seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows"))


def row_count(name: str) -> int:
    """The rows of the last result that was ``counted`` under ``name``; waits until it has been written."""
    return _counts[name].get["rows"]
