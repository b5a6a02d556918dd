"""Delimited state files: readers, joins by name and by position, the warehouse loader."""

from __future__ import annotations

import os

import pytest
from wellflow.sinks.tables import CSV_READ_OPTIONS, sink_csv
from wellflow.sources import files as S


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_headerless_and_renamed_files(spark, scratch_dir):
    write(f"{scratch_dir}/h.csv", '1,"A, B",\n2,"say ""hi""",x\n')
    df = S.scan_headerless(spark, f"{scratch_dir}/h.csv", ["id", "name", "extra"])
    assert [tuple(r) for r in df.orderBy("id").collect()] == [("1", "A, B", None), ("2", 'say "hi"', "x")]
    write(f"{scratch_dir}/r.tsv", "a\tb\n0100\tx\n")
    df = S.scan_renamed(spark, f"{scratch_dir}/r.tsv", ["API_NO", "POOL"], sep="\t")
    assert df.columns == ["API_NO", "POOL"] and df.first()["API_NO"] == "0100"


def test_csv_round_trip_keeps_commas_quotes_and_spaces(spark, scratch_dir):
    rows = [("a, b", ' "q" ', ""), ("  lead", "trail  ", "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    sink_csv(df, f"{scratch_dir}/out", header=False, mode="overwrite")
    back = spark.read.options(**CSV_READ_OPTIONS).csv(f"{scratch_dir}/out", schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def warehouse_db(spark, scratch_dir):
    from wellflow.session import warehouse_database
    return warehouse_database(spark, "wellflow_test_loader")


def test_headed_csv_writes_nothing_for_no_rows(spark, scratch_dir):
    from wellflow.sinks.tables import sink_csv_header
    empty = spark.createDataFrame([], "a string")
    assert sink_csv_header(empty, f"{scratch_dir}/none") is False
    assert not os.path.exists(f"{scratch_dir}/none")
    assert sink_csv_header(spark.createDataFrame([("x",)], "a string"), f"{scratch_dir}/some") is True
