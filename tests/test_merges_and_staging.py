"""Report batch merge laws, JSON staging round trips and the Montana upsert."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from wellflow.operators import reports as R
from wellflow.plans import production, reports


def _rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_batch_merge_laws(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    files = spark.read.parquet(f"{d}/report_files.parquet")
    want = _rows(R.lease_rows(R.latest_versions(files)).select(*R.LEASE_COLUMNS, "source_file"))
    one = f"{scratch_dir}/one"
    reports.merge_report_batch(spark, files, one)
    assert _rows(reports.read_report_store(spark, one)) == want
    # Deliveries one load time at a time, newest first, then everything again.
    many = f"{scratch_dir}/many"
    times = sorted({r[0] for r in files.select("loaded_at").distinct().collect()}, reverse=True)
    for t in times:
        reports.merge_report_batch(spark, files.where(F.col("loaded_at") == F.lit(t)), many)
    reports.merge_report_batch(spark, files, many)
    assert _rows(reports.read_report_store(spark, many)) == want


def test_redelivered_file_with_no_rows_leaves_none(spark, scratch_dir):
    t0 = dt.datetime(2017, 1, 1)
    # Report texts made up for the test.
    good = ('"Lease Name:  A, Lease No.:  1"\n"Well Type: Oil"\n"District: 01"\n'
            '"Jan 2014","1","2","3","4"\n')
    empty = '"Lease Name:  A, Lease No.:  1"\n"Well Type: Oil"\n'
    schema = "source_file string, loaded_at timestamp, body string"
    store = f"{scratch_dir}/store"
    reports.merge_report_batch(spark, spark.createDataFrame([("x/lease_1.csv", t0, good),
                                                              ("x/lease_2.csv", t0, good)], schema), store)
    reports.merge_report_batch(spark, spark.createDataFrame(
        [("x/lease_1.csv", t0 + dt.timedelta(days=1), empty)], schema), store)
    got = reports.read_report_store(spark, store)
    assert [r.source_file for r in got.collect()] == ["x/lease_2.csv"]


def test_json_staging_round_trip_and_bad_arrays(spark, data_root, scratch_dir):
    d = f"{data_root}/odd"
    rows = R.lease_rows(R.latest_versions(spark.read.parquet(f"{d}/report_files.parquet"))).select(
        *R.LEASE_COLUMNS, "source_file")
    path = f"{scratch_dir}/staged"
    reports.stage_json_by_source(rows, path)
    good = {"Date": "Jan 2014", "MCFProduction": 1, "MCFDis": 2, "BBLProduction": 3, "BBLDis": 4,
            "OperName": "ACME, \"INC\" ", "OperNo": 5, "FieldName": "Ünïcode", "FieldNo": 6,
            "LeaseNo": "01", "LeaseName": "L", "WellType": "Oil", "District": "7B"}
    os.makedirs(f"{path}/arrays")
    # Staged array files made up for the test: one good, one empty, one truncated, one wrongly typed.
    with open(f"{path}/arrays/lease_good.json", "w") as f:
        json.dump([good, dict(good, Date="Feb 2014")], f)
    with open(f"{path}/arrays/lease_empty.json", "w") as f:
        f.write("[]")
    with open(f"{path}/arrays/lease_cut.json", "w") as f:
        f.write(json.dumps([good, good])[:-20])
    with open(f"{path}/arrays/lease_typed.json", "w") as f:
        json.dump([good, dict(good, OperNo="not a number")], f)
    back = reports.read_staged_json(spark, path)
    staged = back.where(~F.col("source_file").contains("/arrays/"))
    assert _rows(staged) == _rows(rows)
    arrays = back.where(F.col("source_file").contains("/arrays/"))
    assert sorted(r.Date for r in arrays.collect()) == ["Feb 2014", "Jan 2014"]
    assert {r.source_file.rsplit("/", 1)[1] for r in arrays.collect()} == {"lease_good.json"}
    assert arrays.where(F.col("OperName") == 'ACME, "INC" ').count() == 2


def test_upsert_rerun_changes_nothing(spark, data_root):
    d = f"{data_root}/odd"
    first = production.montana_production_upsert(spark, d)
    again = production.montana_production_upsert(spark, d)
    assert _rows(first) == _rows(again)
    keys = first.groupBy("API_WELLNO", "ST_FMTN_CD", "month").count().where("count > 1").count()
    assert keys == 0
