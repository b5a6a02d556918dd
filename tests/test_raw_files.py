"""Raw delimited files: large ones in parts, broken records apart, and row counts of what was written."""

from __future__ import annotations

import glob
import os
from wellflow.sinks.tables import sink_csv
from wellflow.sources.files import cells_hold_line_breaks, scan_csv, scan_headerless, scan_records
from wellflow.tables import read_table


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_large_files_are_split_unless_cells_hold_line_breaks(spark, scratch_dir):
    # Invented rows; cells hold separators, doubled quotes and, in one file, line breaks.
    plain = "id,name\n" + "".join(f'{i},"a ""{i}"", b"\r\n' for i in range(4000))
    broken = "id,name\n" + "".join(f'{i},"a\n{i}"\n' for i in range(4000, 4100))
    write(f"{scratch_dir}/one/plain 1.csv", plain)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = scan_csv(spark, f"{scratch_dir}/one")
        assert rows.rdd.getNumPartitions() > 3
        assert {(r.id, r.name) for r in rows.collect()} == {(str(i), f'a "{i}", b') for i in range(4000)}
        write(f"{scratch_dir}/one/broken.csv", broken)
        found = cells_hold_line_breaks(spark, f"{scratch_dir}/one")
        assert {f.rsplit("/", 1)[1]: broken for f, broken in found.items()} == {"broken.csv": True, "plain 1.csv": False}
        both = scan_csv(spark, f"{scratch_dir}/one")
        assert both.rdd.getNumPartitions() > 3 and both.columns == ["id", "name"]
        assert {(r.id, r.name) for r in both.where("id >= 4000").collect()} == {(str(i), f"a\n{i}") for i in range(4000, 4100)}
        assert both.count() == 4100
        assert scan_headerless(spark, f"{scratch_dir}/one/broken.csv", ["x", "y"]).count() == 101
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_tables_with_line_breaks_are_read_by_several_tasks(spark, scratch_dir):
    rows = [(str(i), f"a\n{i}") for i in range(1000)]  # invented cells with line breaks
    sink_csv(spark.createDataFrame(rows, "id string, name string").coalesce(1), f"{scratch_dir}/t.csv", header=True, rows_per_file=300)
    assert len([f for f in os.listdir(f"{scratch_dir}/t.csv") if f.endswith(".csv")]) == 4
    assert sorted(tuple(r) for r in scan_csv(spark, f"{scratch_dir}/t.csv").collect()) == sorted(rows)


def test_quotes_are_counted_in_any_text(spark, scratch_dir):
    # Invented lines: letters of several bytes, and quotes that open and close on one line.
    write(f"{scratch_dir}/even.csv", 'a,"é ""ü"" 漢"\n\n"",b\n')
    write(f"{scratch_dir}/odd.csv", 'a,"é\nü"\n')
    found = cells_hold_line_breaks(spark, f"{scratch_dir}/*.csv")
    assert {f.rsplit("/", 1)[1]: broken for f, broken in found.items()} == {"even.csv": False, "odd.csv": True}


def test_records_that_do_not_fit_are_kept_as_read(spark, scratch_dir):
    # Invented records with too few, the right number of and too many fields.
    for name, breaks in (("lines", " "), ("breaks", "\n")):
        write(f"{scratch_dir}/{name}.csv", f'a,b,c\n1,"x, ""y""{breaks}z",\n2,"x,{breaks}y"\n,,\n4,5,6,"7,8"\n')
        rows = scan_records(spark, f"{scratch_dir}/{name}.csv", ["a", "b", "c"]).collect()
        assert [(r._fields, r._record) for r in rows] == [(3, None), (2, f'2,"x,{breaks}y"'), (3, None), (4, '4,5,6,"7,8"')]
        assert tuple(rows[0])[:3] == ("1", f'x, "y"{breaks}z', None)
