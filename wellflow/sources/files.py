"""Readers for delimited state extracts and database tables.

State agencies publish comma or tab files, with or without a header line.
Every column is read as text (no type inference); identifiers such as API
numbers keep their leading zeros. Doubled quotes inside quoted fields are
read as one quote.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def text_schema(names: Sequence[str]) -> StructType:
    """A schema of text columns with the given names."""
    return StructType([StructField(n, StringType()) for n in names])


def cells_hold_line_breaks(spark: SparkSession, path: str) -> dict[str, bool]:
    """For each delimited file at ``path``, whether a quoted cell in it goes on over several lines.

    A whole record has an even number of quote characters, and so has each of
    its lines unless a cell is open at the line's end. The files are read as
    plain lines, which Spark does in parallel however large a file is.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    files = spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.max(quotes % 2 == 1).alias("open"))
    return {unquote(r["file"]): r["open"] for r in files.collect()}


def read_delimited(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Delimited files with the given columns, large ones in parallel.

    Spark can split a file by byte range only where every line is a record of
    its own. Files in which cells hold line breaks are read whole, each by one
    task, and all others in parts.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **options)
    files = cells_hold_line_breaks(spark, path)
    if not any(files.values()):
        return reader.csv(path)
    kinds = [(whole, [as_literal_path(f) for f in sorted(files) if files[f] == whole]) for whole in (True, False)]
    return reduce(DataFrame.union, [reader.option("multiLine", str(whole).lower()).csv(paths) for whole, paths in kinds if paths])


def as_literal_path(path: str) -> str:
    """A path with the characters escaped that readers take for patterns."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def header_names(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """The column names in the first file's header; only that record is read."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path, header=True, sep=sep, inferSchema=False).columns


def scan_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A delimited file (or folder or glob) with a header line; all columns text."""
    return read_delimited(spark, path, text_schema(header_names(spark, path, sep)), header="true", sep=sep)


def scan_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated file with a header line."""
    return scan_csv(spark, path, sep="\t")


def scan_glob(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Many same-layout files as one table; names come from the headers.

    A file whose header lists the columns in another order is an error
    instead of being read by position: the names are taken from the headers
    once, then every file's header is checked against them while reading.
    Column pruning is off for this read, so the check also runs for queries
    that need no columns, such as a row count.
    """
    return read_delimited(spark, path, text_schema(header_names(spark, path, sep)), header="true", sep=sep,
                          enforceSchema="false", columnPruning="false")


def scan_headerless(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """A file without a header, its columns named by position."""
    return read_delimited(spark, path, text_schema(names), header="false", sep=sep)


def scan_renamed(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """A file whose header line is skipped and replaced by ``names`` (by position)."""
    return scan_csv(spark, path, sep=sep).toDF(*names)


#: The column of ``scan_records`` that holds a record's text where its number of fields is wrong.
RECORD = "_record"


def scan_records(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """A headed file read by position, with the records that do not fit.

    Beside the columns ``names`` there are ``_fields``, the number of fields of
    each record, and ``_record``, its text as read, which is null where the
    number is right. The fields that a record does have are filled in.
    """
    rows = read_delimited(spark, path, text_schema([*names, RECORD]), header="true", sep=sep, columnPruning="false",
                          columnNameOfCorruptRecord=RECORD)
    between = F.regexp_replace(RECORD, '"[^"]*"', "")  # what is left of a record has only separators that count
    fields = F.length(between) - F.length(F.replace(between, F.lit(sep), F.lit(""))) + 1
    return rows.withColumn("_fields", F.coalesce(fields, F.lit(len(names))).cast("long"))


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                        num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """All rows of a database table over JDBC, columns as the database describes them.

    With ``partition_column`` (a number, date or text), the table is read in up
    to ``num_partitions`` parallel slices of about equal size, also where its
    values are unevenly spread: the database first finds the value that each
    slice begins with. Rows with a null in that column fall in the first slice,
    so every row is read once.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    starts = spark.read.jdbc(url, f"({slice_starts_sql(table, partition_column, num_partitions)}) b", properties=props)
    return spark.read.jdbc(url, table, predicates=slice_conditions(partition_column, [r[1] for r in sorted(starts.collect(), key=lambda r: r[0])]),
                           properties=props)


def slice_starts_sql(table: str, column: str, slices: int) -> str:
    """SQL for the number and the smallest value of each of so many equally large parts of a table, in the order of ``column``."""
    return (f"SELECT slice_no, MIN({column}) AS slice_start FROM (SELECT {column}, NTILE({slices}) OVER (ORDER BY {column}) AS slice_no "
            f"FROM {table} WHERE {column} IS NOT NULL) s GROUP BY slice_no")


def slice_conditions(column: str, starts: Sequence) -> list[str]:
    """SQL conditions that split a table into slices beginning at the given values, of which every row meets exactly one.

    The values come in the database's own order, which for text depends on its language settings.

    The first slice also takes nulls and all smaller values. A value that
    begins several slices begins one, since its rows cannot be told apart.
    """
    def literal(x) -> str:
        if isinstance(x, dt.datetime):
            return f"TIMESTAMP '{x:%Y-%m-%d %H:%M:%S.%f}'"
        if isinstance(x, dt.date):
            return f"DATE '{x:%Y-%m-%d}'"
        return "'" + x.replace("'", "''") + "'" if isinstance(x, str) else str(x)

    cuts = [literal(x) for x in list(dict.fromkeys(starts))[1:]]
    if not cuts:
        return ["1 = 1"]
    return [f"{column} < {cuts[0]} OR {column} IS NULL",
            *(f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])), f"{column} >= {cuts[-1]}"]
