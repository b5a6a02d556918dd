"""Cases that once went wrong: long fields, late reports, re-runs, database slices, forecasts."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from wellflow import session
from wellflow.operators import reports as R
from wellflow.plans import decline, production, reports
from wellflow.session import materialize, warehouse_database
from wellflow.sinks.tables import replace_table, sink_table
from wellflow.sources.files import slice_conditions, slice_starts_sql
from wellflow.streaming import jobs

REPORT = "source_file string, loaded_at timestamp, body string"


def _lease_report(lease: str) -> str:
    # A report text made up for the test.
    return (f'"Lease Name:  {lease}, Lease No.:  1"\n"Well Type: Oil"\n"District: 01"\n'
            f'"Jan 2014","1","2","3","4","{"N" * 100_000}","5","Field","6"\n')


def test_a_very_long_quoted_field_parses(spark):
    files = spark.createDataFrame([("a/lease_1.csv", dt.datetime(2017, 1, 1), _lease_report("A"))], REPORT)
    rows = R.lease_rows(files).collect()
    assert len(rows) == 1 and len(rows[0].OperName) == 100_000


def test_store_and_staging_take_long_report_paths(spark, scratch_dir):
    path = "/".join(["folder" * 8] * 8) + "/lease_1.csv"
    files = spark.createDataFrame([(path, dt.datetime(2017, 1, 1), _lease_report("A"))], REPORT)
    reports.merge_report_batch(spark, files, f"{scratch_dir}/store")
    assert [r.source_file for r in reports.read_report_store(spark, f"{scratch_dir}/store").collect()] == [path]
    rows = R.lease_rows(files).select(*R.LEASE_COLUMNS, "source_file")
    reports.stage_json_by_source(rows, f"{scratch_dir}/json")
    assert [r.source_file for r in reports.read_staged_json(spark, f"{scratch_dir}/json").collect()] == [path]


def test_staging_without_reports_and_with_wrong_types(spark, scratch_dir):
    none = spark.createDataFrame([], REPORT)
    path = f"{scratch_dir}/json"
    reports.stage_json_by_source(R.lease_rows(none).select(*R.LEASE_COLUMNS, "source_file"), path)
    assert reports.read_staged_json(spark, path).count() == 0
    os.makedirs(f"{path}/arrays")
    # Staged arrays made up for the test: right types, a number as text, a text as number.
    for name, record in (("good", {"OperNo": 5, "OperName": "A"}), ("text", {"OperNo": "5"}), ("number", {"OperName": 123})):
        with open(f"{path}/arrays/lease_{name}.json", "w") as f:
            json.dump([record], f)
    assert [r.OperNo for r in reports.read_staged_json(spark, path).collect()] == [5]


def test_results_of_two_runs_stay_readable(spark):
    db = warehouse_database(spark, "wellflow_runs")
    first = sink_table(spark.range(3).toDF("n"), f"{db}.numbers")
    second = sink_table(spark.range(5).toDF("n"), f"{db}.numbers")
    assert (first.count(), second.count(), spark.table(f"{db}.numbers").count()) == (3, 5, 5)
    assert [(t.name, t.tableType) for t in spark.catalog.listTables(db) if not t.isTemporary] == [("numbers", "MANAGED")]


def test_a_failed_write_leaves_the_table_as_it_was(spark):
    db = warehouse_database(spark, "wellflow_failed")
    sink_table(spark.range(3).toDF("n"), f"{db}.numbers")
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).alias("n")), f"{db}.numbers")
    assert spark.table(f"{db}.numbers").count() == 3


def test_intermediate_results_expire(spark):
    old = materialize(spark.range(3), "expiring")
    folder = old.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert os.path.isdir(folder)
    spark.conf.set(session.KEEP_HOURS[0], "0")
    try:
        assert materialize(spark.range(4), "expiring").count() == 4
    finally:
        spark.conf.unset(session.KEEP_HOURS[0])
    assert not os.path.exists(folder)


def test_streams_read_table_folders_and_go_on(spark, data_root, scratch_dir):
    data = f"{scratch_dir}/tables"
    source = f"{data_root}/sf0.001"
    for name in ("nd_production", "mt_well_production"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{data}/{name}.parquet")
    target = f"{scratch_dir}/target"
    want = production.unify_production(*(spark.read.parquet(f"{source}/{n}.parquet") for n in ("nd_production", "mt_well_production")))
    for _ in range(2):
        got = jobs.streaming_unified_production(spark, data, target)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_merge_reads_only_the_months_of_a_batch(spark, scratch_dir):
    from wellflow.operators.latest import only_partitions
    path = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(i, f"2014-0{1 + i % 5}") for i in range(20)], "k int, month string")
    rows.write.partitionBy("month").parquet(path)
    kept = only_partitions(spark.read.parquet(path), rows.where("month = '2014-02'"), "month")
    assert {r.month for r in kept.collect()} == {"2014-02"}
    assert "PartitionFilters: [isnotnull(month" in kept._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_database_slices_are_even_and_hold_every_row_once():
    # An in-process database; most keys lie close together, and one value fills a fifth of the table.
    db = duckdb.connect()
    db.execute("""CREATE TABLE t AS SELECT CASE WHEN i % 50 = 0 THEN NULL WHEN i % 5 = 1 THEN 7 WHEN i < 990 THEN i ELSE i * 1000000 END AS n,
                  DATE '2014-01-01' + CAST(sqrt(i) AS int) AS d, TIMESTAMP '2014-01-01' + to_microseconds(i * i) AS ts, 'it''s ' || i AS s
                  FROM range(1000) r(i)""")
    for column, most in (("n", 350), ("d", 180), ("ts", 130), ("s", 130)):
        for slices in (1, 8, 5000):
            starts = [r[1] for r in sorted(db.execute(slice_starts_sql("t", column, slices)).fetchall())]
            found = [db.execute(f"SELECT count(*) FROM t WHERE {c}").fetchone()[0] for c in slice_conditions(column, starts)]
            assert sum(found) == 1000 and len(found) <= slices and (slices == 1 or max(found) <= most)
    assert slice_conditions("n", []) == ["1 = 1"]


def test_forecast_starts_after_the_data_and_recovery_has_no_cap(spark):
    start = dt.date(2010, 1, 1)
    months = [dt.date(2010 + i // 12, 1 + i % 12, 1) for i in range(36)]
    wm = spark.createDataFrame(
        [("old", m, "ND", 100, 1, 1, 30) for m in months[:12]] + [("flat", m, "ND", 100, 1, 1, 30) for m in months],
        "api_no string, month date, state string, oil_bbl long, gas_mcf long, water_bbl long, days_produced long")
    made = decline.forecast(wm).collect()
    assert {r.month for r in made} == {dt.date(2013, m, 1) for m in range(1, 13)} and start < min(r.month for r in made)
    assert all(abs(r.oil_bbl - (100 if r.api_no == "flat" else 0)) < 1e-6 for r in made)
    fits = {r.api_no: r for r in decline.hyperbolic_fit(wm).collect()}
    assert not fits["flat"].reaches_limit or fits["flat"].eur_bbl > 3600
