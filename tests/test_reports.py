"""Report ingestion: golden cases and a brute-force check on the report samples."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import report_brute_force as ref
from wellflow.operators import reports as R
from wellflow.plans import reports as RP

# Report texts below are made up for the tests.
LEASE_A = (
    '"Lease Name:  ELM CREEK, Lease No.:  01234"\n"Well Type: Oil"\n"District: 7B"\n\n'
    ',"OIL (BBL)",,"GAS (MCF)",\n"Date","Production","Disposition","Production","Disposition"\n'
    '"Jan 2014","1,200","1,100","300","290","ACME, INC.","000123","BIG ""A"" FIELD","00456"\n'
    '"Feb 2014","NO RPT","0","5","4"\n"Total","1,200","1,100","305","294"\n')
LEASE_B = (
    '"Lease Name:  DRY FORK, Lease No.:  200001"\r\n"Well Type: Gas"\r\n"District: 08"\r\n'
    '"Date","Production","Disposition","Production","Disposition"\r\n'
    '"Jan 2014","9,000","8,900","40","35","BOREAL","77","SAND","88"\r\n')
PRODUCTION = (
    '"Initial View: Lease"\n"Well Type: Oil"\n"District: Statewide"\n"Date Range: Jan 2014 - Mar 2014"\n'
    '"Lease Name","Lease No.","District","Well No.","Oil","Casinghead","GW Gas","Condensate"\n'
    '"ELM CREEK","01234","7B","1","1,200","300","0","0"\n"ORPHAN","09999","7B","","10","0","0","0"\n'
    '"Total","","","","1,210","300","0","0"\n')
NO_CLOSING = '"Lease Name:  X, Lease No.:  1"\n"Well Type: Oil"\n"Jan 2014","1","2","3","4"\n'


def disposition(well_type: str) -> str:
    nums = ",".join(f'"{i}"' for i in range(1, 23))
    return (f'"Lease Name:  ELM CREEK, Lease No.:  01234"\n"Well Type: {well_type}"\n"District: 7B"\n'
            f'"Date",{",".join(chr(34) + "D" + str(i) + chr(34) for i in range(22))}\n"Jan 2014",{nums}\n')


T0 = dt.datetime(2016, 12, 31, 18, 0, 0)


@pytest.fixture()
def files(spark):
    rows = [
        ("a/lease_1.csv", T0, LEASE_A),
        ("b/lease_1.csv", T0, LEASE_B),
        ("production_1.csv", T0, PRODUCTION),
        ("c/lease_9.csv", T0, NO_CLOSING),
        ("d/disposition_1.csv", T0, disposition("Oil")),
        ("d/disposition_2.csv", T0, disposition("Gas")),
        ("d/disposition_3.csv", T0, disposition("Both")),
        ("notes_1.txt", T0, "exported by hand\n"),
        # An older delivery of a/lease_1.csv that the newer one replaces.
        ("a/lease_1.csv", T0 - dt.timedelta(days=30), LEASE_B),
    ]
    return spark.createDataFrame(rows, "source_file string, loaded_at timestamp, body string")


def test_lease_golden(files):
    got = Counter(tuple(r) for r in R.lease_rows(R.latest_versions(files)).select(*R.LEASE_COLUMNS).collect())
    assert got == Counter([
        ("Jan 2014", 300, 290, 1200, 1100, "ACME, INC.", 123, "BIG A FIELD", 456, "01234", "ELM CREEK", "Oil", "7B"),
        ("Feb 2014", 5, 4, 0, 0, "", 0, "", 0, "01234", "ELM CREEK", "Oil", "7B"),
        ("Jan 2014", 9000, 8900, 40, 35, "BOREAL", 77, "SAND", 88, "200001", "DRY FORK", "Gas", "08"),
    ])


def test_production_golden(files):
    got = Counter(tuple(r) for r in R.production_rows(R.latest_versions(files))
                  .select(*R.PRODUCTION_COLUMNS).collect())
    assert got == Counter([
        ("Lease", "Oil", "Jan 2014", "ELM CREEK", "01234", "7B", "1", 1200, 300, 0, 0),
        ("Lease", "Oil", "Jan 2014", "ORPHAN", "09999", "7B", "", 10, 0, 0, 0),
    ])


def test_disposition_golden(files):
    latest = R.latest_versions(files)
    oil = R.disposition_rows(latest, "Oil").collect()
    gas = R.disposition_rows(latest, "Gas").collect()
    assert len(oil) == 1 and len(gas) == 1
    o, g = oil[0], gas[0]
    assert (o.Production, o.OilDis0, o.OilDis9, o.OilDisNc, o.GasProduction, o.GasDis1, o.GasDisNc) == \
        (1, 2, 11, 12, 13, 14, 22)
    assert (g.Production, g.GasDis1, g.GasDis9, g.GasDisNc, g.OilProduction, g.OilDis0, g.OilDisNc) == \
        (1, 2, 10, 11, 12, 13, 22)


def test_audit_golden(files):
    latest = R.latest_versions(files)
    rows = {}
    for kind in R.KINDS:
        for r in R.audit(R.of_kind(latest, kind), kind).collect():
            rows[r.source_file] = (r.kind, r.status, r.detail_rows, r.has_total)
    assert rows["c/lease_9.csv"] == ("lease", "no_closing_label", 0, False)
    assert rows["a/lease_1.csv"] == ("lease", "ok", 2, True)
    assert rows["d/disposition_3.csv"] == ("disposition", "ok", 1, False)
    assert "notes_1.txt" not in rows


def _files(data_root, sample):
    import pyarrow.parquet as pq
    t = pq.read_table(f"{data_root}/{sample}/report_files.parquet").to_pylist()
    return [(r["source_file"], r["loaded_at"], r["body"]) for r in t]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ingests_match_brute_force(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    files = _files(data_root, sample)
    lease = RP.lease_report_ingest(spark, data_dir).collect()
    assert Counter(tuple(r) for r in lease) == Counter(r[:-1] for r in ref.lease_rows(files))
    prod = RP.production_report_ingest(spark, data_dir).collect()
    assert Counter(tuple(r) for r in prod) == Counter(ref.production_rows(files))
    for wt, fn in (("Oil", RP.oil_disposition_ingest), ("Gas", RP.gas_disposition_ingest)):
        got = fn(spark, data_dir).collect()
        assert Counter(tuple(r) for r in got) == Counter(ref.disposition_rows(files, wt))
    audit = RP.report_parse_audit(spark, data_dir).collect()
    assert Counter(tuple(r) for r in audit) == Counter(ref.audit_rows(files))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_join_and_yearly_totals(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    files = _files(data_root, sample)
    lease = [r[:-1] for r in ref.lease_rows(files)]
    prod = ref.production_rows(files)
    want = Counter((p[5], p[2], p[4], p[6], p[1], le[6], le[5], le[10])
                   for p in prod for le in lease if (p[5], p[4], p[2]) == (le[12], le[9], le[0]))
    got = Counter(tuple(r) for r in RP.report_production_lease_join(spark, data_dir).collect())
    assert got == want
    yearly = {}
    import re
    for le in lease:
        m = re.fullmatch(r"(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) ([0-9]{4})", le[0])
        if not m:
            continue
        k = (le[12], le[9], le[11], int(m.group(2)))
        v = yearly.setdefault(k, [0, 0, 0, 0, 0])
        v[0] += 1
        v[1] += le[3]
        v[2] += le[4]
        v[3] += le[1]
        v[4] += le[2]
    got = {tuple(r)[:4]: list(tuple(r)[4:]) for r in RP.lease_report_yearly_totals(spark, data_dir).collect()}
    assert got == yearly


def test_consolidation_counts_equal_ingests(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    summary = RP.report_consolidation(spark, data_dir)
    per_kind = {r.kind: r.n for r in summary.groupBy("kind").agg(F.sum("rows").alias("n")).collect()}
    assert per_kind.get("lease", 0) == RP.lease_report_ingest(spark, data_dir).count()
    assert per_kind.get("production", 0) == RP.production_report_ingest(spark, data_dir).count()
    assert per_kind.get("disposition_oil", 0) == RP.oil_disposition_ingest(spark, data_dir).count()
    assert per_kind.get("disposition_gas", 0) == RP.gas_disposition_ingest(spark, data_dir).count()
