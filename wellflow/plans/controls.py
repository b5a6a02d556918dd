"""Control totals of the joins between production and the records it belongs to.

A join drops production rows without a partner and repeats those with several.
These totals show both after every load. No join is run for them: rows are
counted by key on either side first, so a key that holds many rows travels as
one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.functions import normalize_api
from wellflow.plans.reports import lease_report_ingest, production_report_ingest
from wellflow.tables import read_table


def join_totals(job: str, production: DataFrame, partners: Sequence[tuple[DataFrame, Mapping[str, str | Column]]]) -> DataFrame:
    """``job``, ``production_rows``, ``unmatched_rows`` and ``joined_rows`` of an inner join, as one row.

    Each partner comes with the columns it is joined on: those of
    ``production`` by name, each with its own column or expression. Nulls match
    nothing.
    """
    rows = production.groupBy(*dict.fromkeys(c for _, on in partners for c in on)).agg(F.count(F.lit(1)).alias("rows"))
    matches = F.lit(1)
    for i, (partner, on) in enumerate(partners):
        own = partner.groupBy(*[(F.col(c) if isinstance(c, str) else c).alias(key) for key, c in on.items()])
        rows = rows.join(own.agg(F.count(F.lit(1)).alias(f"partners_{i}")), list(on), "left")
        matches = matches * F.coalesce(f"partners_{i}", F.lit(0))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.select("rows", matches.alias("matches")).agg(
        total(F.col("rows")).alias("production_rows"), total(F.when(F.col("matches") == 0, F.col("rows"))).alias("unmatched_rows"),
        total(F.col("rows") * F.col("matches")).alias("joined_rows")).select(F.lit(job).alias("job"), "*")


def state_join_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the six production joins, and the production rows that each drops."""
    def table(name: str, api: str | None = None) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return df.withColumn(api, F.nullif(F.col(api), F.lit(""))) if api else df  # an empty API number names no well

    return reduce(DataFrame.union, [
        join_totals("reports", production_report_ingest(spark, data_dir),
                    [(lease_report_ingest(spark, data_dir), {c: c for c in ("District", "LeaseNo", "Date")})]),
        join_totals("alaska", table("ak_well_production", "API_WellNo"), [(table("ak_well_master"), {"API_WellNo": "API_WellNo"})]),
        join_totals("california", table("ca_gas_production"), [(table("ca_gas_wells"), {"PWT__ID": "PWT__ID"})]),
        join_totals("montana", table("mt_well_production", "API_WELLNO"), [
            (table("mt_lease_production"), {"Lease_Unit": "Lease_Unit", "rpt_date": "Rpt_Date"}),
            (table("mt_well_data"), {"API_WELLNO": "API_WellNo"}),
            (table("mt_well_search"), {"API_WELLNO": normalize_api("API_NO")})]),
        join_totals("new_mexico", table("nm_county_production", "API"), [(table("nm_wells"), {"API": "API"})]),
        join_totals("texas", table("tx_lease_cycle"), [(table("tx_well_completion"), {c: c for c in ("LEASE_NO", "DISTRICT_NAME")})])])
