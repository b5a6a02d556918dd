"""Invariants the jobs promise, checked on the samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wellflow.plans import montana, production
from wellflow.tables import read_table

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_history_join_coverage_law(spark, data_root, sample):
    d = f"{data_root}/{sample}"
    cov = montana.montana_join_coverage(spark, d)
    expected = {r.API_WELLNO for r in cov.where("in_well_data AND in_search AND lease_matched_rows > 0").collect()}
    joined = {r.API_WELLNO for r in montana.montana_history_production(spark, d).select("API_WELLNO")
              .distinct().collect()}
    assert joined == expected


@pytest.mark.parametrize("sample", SAMPLES)
def test_validation_partitions_the_input(spark, data_root, sample):
    d = f"{data_root}/{sample}"
    rows = read_table(spark, d, "nd_production").count() + read_table(spark, d, "mt_well_production").count()
    accepted = production.unify_production(read_table(spark, d, "nd_production"),
                                           read_table(spark, d, "mt_well_production")).count()
    rejected = production.rejected_production(read_table(spark, d, "nd_production"),
                                              read_table(spark, d, "mt_well_production")).count()
    assert accepted + rejected == rows


@pytest.mark.parametrize("sample", SAMPLES)
def test_lease_allocations_add_up(spark, data_root, sample):
    d = f"{data_root}/{sample}"
    alloc = montana.montana_lease_allocation(spark, d).groupBy("Lease_Unit", "month").agg(
        F.sum("allocated_oil_bbl").alias("a"))
    lease = montana.lease_unit_months(read_table(spark, d, "mt_lease_production"))
    bad = alloc.join(lease, ["Lease_Unit", "month"]).where(F.abs(F.col("a") - F.col("lease_oil_bbl")) > 1e-6)
    assert bad.count() == 0
