"""Golden cases for the unified production layout and the unified well index."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tables import (
    MT_PRODUCTION, MT_SEARCH, MT_SURFACE, MT_WELL_DATA, ND_INDEX, ND_PRODUCTION, by_position, write_text_table,
)
from wellflow.plans import production, wells

# Well records below are made up for the tests.
ND_ROWS = [
    ("1", "3300100001", "Bakken", "03-2015", "100", "20", "300", "31", "95", "280", "20"),
    ("1", "3300100001", "Bakken", "junk", "1", "1", "1", "1", "1", "1", "1"),
    ("1", "3300100001", "bakken ", "3-2015", None, "n/a", "7", "30", None, None, None),
    ("1", "", "Bakken", "04-2015", "1", "1", "1", "1", "1", "1", "1"),
    ("1", "3300100002", "Bakken", "13-2015", "1", "1", "1", "1", "1", "1", "1"),
]
MT_ROWS = [
    ("12/31/1999", "2500100001", "F1", "Upper", "L-old", "7", "Acme", "10", "30", "20", "31", "N", "P", None),
    ("01/31/2015", "2500100001", "F1", "Upper", "L-new", "7", "Acme", "11", "33", "22", "30", "N", "P", None),
    ("01/31/2015", "2500100001", "F2", "Lower", "L-new", "7", "Acme", "5", None, "6", "30", "N", "P", None),
    ("02/30/2015", "2500100001", "F2", "Lower", "L-new", "7", "Acme", "5", None, "6", "30", "N", "P", None),
    ("00/00/0000", "2500100009", "F1", "Upper", "L-x", "7", "Acme", "1", "1", "1", "1", "N", "P", None),
]


@pytest.fixture()
def state_dir(spark, scratch_dir):
    write_text_table(spark, scratch_dir, "nd_production", ND_PRODUCTION, ND_ROWS)
    write_text_table(spark, scratch_dir, "mt_well_production", MT_PRODUCTION, MT_ROWS)
    write_text_table(spark, scratch_dir, "nd_well_index", ND_INDEX, [by_position(ND_INDEX, {
        0: "3300100001", 1: "1", 2: "Boreal", 3: "Fox 1", 4: "Fox", 5: "n1", 8: "Confidential", 9: "9000",
        10: "Dunn", 16: "Ridge", 17: "Bakken", 18: "c", 19: "i", 20: "Horizontal", 21: "47.1", 22: "-102.5",
        23: "og", 24: "a", 26: "03/09/2015"})])
    write_text_table(spark, scratch_dir, "mt_well_data", MT_WELL_DATA, [
        by_position(MT_WELL_DATA, {0: "2500100001", 2: "Acme", 3: "Elk 2", 4: "Oil", 6: "Producing", 18: "R",
                                   22: "Basin", 23: "1998-04-05 00:00:00", 26: "7000"}),
        by_position(MT_WELL_DATA, {0: "2500100002", 2: "Acme", 3: "Never Produced", 4: "Dry", 6: "Plugged",
                                   18: "V"})])
    write_text_table(spark, scratch_dir, "mt_well_search", MT_SEARCH, [
        by_position(MT_SEARCH, {0: "25-001-00001", 5: "Teton", 7: "5/6/1998"}),
        by_position(MT_SEARCH, {0: "25-001-00002", 5: "Teton"})])
    write_text_table(spark, scratch_dir, "mt_well_surface", MT_SURFACE, [
        ("25-001-00001", "-112.2", "47.8"), ("25-001-00002", "-112.3", "47.9")])
    return scratch_dir


def test_unified_production_golden(spark, state_dir):
    got = Counter(tuple(r) for r in production.unified_production(spark, state_dir).collect())
    assert got == Counter([
        ("3300100001", "Bakken", "2015/3/1", "100", "20", "300", "31"),
        ("3300100001", "bakken ", "2015/3/1", "", "N/A", "7", "30"),
        ("2500100001", "", "1999/12/1", "10", "20", "30", "31"),
        ("2500100001", "", "2015/1/1", "11", "22", "33", "30"),
        ("2500100001", "", "2015/1/1", "5", "6", "", "30"),
    ])


def test_rejected_rows_complete_the_input(spark, state_dir):
    rejected = production.unified_production_validation(spark, state_dir)
    reasons = Counter((r.source_table, r.reason) for r in rejected.collect())
    assert reasons == Counter({("nd_production", "bad_date"): 2, ("nd_production", "missing_api"): 1,
                               ("mt_well_production", "bad_date"): 2})
    accepted = production.unified_production(spark, state_dir).count()
    assert accepted + rejected.count() == len(ND_ROWS) + len(MT_ROWS)


def test_unified_well_index_golden(spark, state_dir):
    got = Counter(tuple(r) for r in wells.unified_well_index(spark, state_dir).collect())
    mt = ("2500100001", "ACME", "ELK 2", "", "L-new", "4/5/1998", "5/6/1998", "", "7000", "TETON", "BASIN", "", "",
          "", "HORIZONTAL RE-DRILL/RE-ENTRY", "47.8", "-112.2", "OIL", "PRODUCING", "")
    assert got == Counter([
        ("3300100001", "BOREAL", "FOX 1", "FOX", "N1", "", "", "", "9000", "DUNN", "RIDGE", "BAKKEN", "C", "I",
         "HORIZONTAL", "47.1", "-102.5", "OG", "A", "3/9/2015"),
        mt, mt,
    ])


def test_latest_month_compares_dates(spark, state_dir):
    got = {r.API_WELLNO: r.Month for r in wells.montana_last_report_month(spark, state_dir).collect()}
    assert got == {"2500100001": "01/2015"}


def test_well_month_collapses_pools_and_repeats(spark, state_dir):
    rows = {(r.api_no, str(r.month)): r for r in production.well_month_production(spark, state_dir).collect()}
    nd = rows[("3300100001", "2015-03-01")]
    assert (nd.state, nd.oil_bbl, nd.gas_mcf, nd.water_bbl, nd.days_produced) == ("ND", 100, 307, 20, 31)
    mt = rows[("2500100001", "2015-01-01")]
    assert (mt.oil_bbl, mt.gas_mcf, mt.water_bbl) == (16, 33, 28)


def test_well_months_of_repeats_and_versions(spark):
    # Invented reports: repeats but for edge spaces, other ways to write a month, missing volumes, amended reports.
    nd = spark.createDataFrame([
        ("1", "33", "Bakken", "03-2015", "100", "20", None, "31", "95", None, "20"),
        ("1", " 33 ", "Bakken", "03-2015", "100", "20", None, "31", "95", None, "20"),
        ("1", "33", "Bakken", "3-2015", "100", "20", None, "31", "95", None, "20"),
        ("1", "33", "Bakken", "3-2015", "0100", "20", None, "31", "95", None, "20"),
        ("1", " ", None, "4-2015", None, None, None, None, None, None, None),
        ("1", None, "Bakken", "4-2015", "1", "1", "1", "1", "1", "1", "1")], ", ".join(f"{c} string" for c in ND_PRODUCTION))
    mt = spark.createDataFrame([by_position(MT_PRODUCTION, dict(enumerate(row))) for row in (
        ("01/31/2015", "25", "F1", None, None, None, None, "10", "30", "20", "31", "N", "P", "2015-02-01"),
        ("1/31/2015", "25", "F1", None, None, None, None, "11", "33", "22", "30", "Y", "P", "2015-03-01"),
        ("01/31/2015", "25 ", "F1", None, None, None, None, "5", None, "6", "29", "N", "P", None))],
        ", ".join(f"{c} string" for c in MT_PRODUCTION))
    months = production.build_well_month(nd, mt)
    assert {(r.api_no, r.month.isoformat(), *tuple(r)[2:]) for r in months.collect()} == {
        ("33", "2015-03-01", "ND", 300, None, 60, 31), ("", "2015-04-01", "ND", None, None, None, None),
        ("25", "2015-01-01", "MT", 16, 33, 28, 30)}
    plan = months._jdf.queryExecution().executedPlan().toString()
    keys = [set(re.findall(r"(\w+)#", line)) for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("API_WELLNO" in k for k in keys) and any("Date" in k for k in keys)
    assert not any({"API_WELLNO", "api_no"} <= k or {"Date", "month"} <= k for k in keys)  # nothing is sent twice
