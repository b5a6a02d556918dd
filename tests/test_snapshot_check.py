"""Lease reports against the lease-cycle snapshot, on invented rows."""

from __future__ import annotations

import datetime as dt

from wellflow.plans.reports import compare_with_snapshot, lease_report_ingest, lease_report_snapshot_check


def test_report_rows_are_compared_by_lease_and_month(spark):
    rows = spark.createDataFrame([
        ("Jan 2014", 5, 10, "007", "Oil", "7b"), ("Jan 2014", 5, 10, "007", "Oil", "7b"),  # repeats stay
        ("FEB 2014", 5, 10, "7", "Oil", "7B"), ("Mar 2014", 5, 10, "7", "Oil", "7B"), ("Jan 2014", 5, 10, "7", "Gas", "7B"),
        ("Total", 5, 10, "7", "Oil", "7B"), ("Jan 2014", 5, 10, "x7", "Oil", "7B"), ("Jan 2014", 5, 10, "7", "", "7B"),
    ], "Date string, MCFProduction long, BBLProduction long, LeaseNo string, WellType string, District string")
    cycle = spark.createDataFrame([
        ("O", "7B", 7, 201401, 8, 2, None, 5), ("O", "7B", 7, 201402, 10, None, 6, None), ("O", "08", 7, 201403, 10, 0, 5, 0),
    ], "OIL_GAS_CODE string, DISTRICT_NAME string, LEASE_NO long, CYCLE_YEAR_MONTH long, LEASE_OIL_PROD_VOL long, "
       "LEASE_COND_PROD_VOL long, LEASE_GAS_PROD_VOL long, LEASE_CSGD_PROD_VOL long")
    got = sorted((r["OIL_GAS_CODE"], r["month"], r["status"], r["snapshot_bbl"]) for r in compare_with_snapshot(rows, cycle).collect())
    assert got == [("G", dt.date(2014, 1, 1), "missing", None), ("O", dt.date(2014, 1, 1), "equal", 10), ("O", dt.date(2014, 1, 1), "equal", 10),
                   ("O", dt.date(2014, 2, 1), "different", 10), ("O", dt.date(2014, 3, 1), "missing", None)]


def test_every_report_row_that_names_a_lease_and_month_is_checked(spark, data_root):
    for sample in ("sf0.01", "odd"):
        rows = lease_report_ingest(spark, f"{data_root}/{sample}").toPandas()
        months = rows["Date"].str.fullmatch(r"[A-Za-z]{3} [0-9]{4}")
        named = months & rows["WellType"].isin(["Oil", "Gas"]) & rows["LeaseNo"].str.fullmatch("[0-9]+")
        got = lease_report_snapshot_check(spark, f"{data_root}/{sample}").toPandas()
        assert len(got) == named.sum() > 0
        assert got["report_bbl"].sum() == rows.loc[named, "BBLProduction"].sum()
