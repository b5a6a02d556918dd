"""Writers: managed tables, CSV exports and catalog text tables over CSV.

CSV is written quote-aware (inner quotes doubled) and without trimming
values, so commas, quotes and edge spaces survive a round trip. Where a
result goes to both Parquet and CSV, the Parquet table is written once and
the CSV is exported from it, so the plan runs a single time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellflow.operators.latest import table_exists
from wellflow.session import materialize, run_together

# Options that make Spark's CSV writer lossless for text: doubled quotes as the
# escape, no trimming, and a null token that never occurs in the data.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def sink_table(df: DataFrame, name: str, keep_rows: bool = True) -> DataFrame:
    """Replaces managed table ``database.table`` by the rows of ``df`` and returns them.

    ``df`` runs once, into files of its own, which the returned rows are read
    from. They stay readable while later runs replace the table, until
    intermediate results expire (see ``wellflow.session.materialize``).
    Callers that only need the table leave out that copy with ``keep_rows``
    false: ``df`` then runs straight into the table and is returned as it is.
    """
    rows = materialize(df, name.split(".")[1]) if keep_rows else df
    replace_table(rows, name)
    return rows


def replace_table(rows: DataFrame, name: str) -> None:
    """Fills a new managed table and gives it the name ``database.table`` once it is complete.

    Until then, the earlier table stays as it was, so a failed write loses
    nothing. The catalog deletes the earlier table's files.
    """
    spark = rows.sparkSession
    database, table = name.split(".")
    fresh = f"`{database}`.`{table}_{uuid.uuid4().hex[:12]}`"
    rows.write.format("parquet").saveAsTable(fresh)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO `{database}`.`{table}`")


def sink_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
             compression: str | None = None, quote_all: bool = False, sep: str = ",", rows_per_file: int = 0) -> None:
    """Delimited output, quote-aware; ``mode`` as in ``DataFrameWriter``.

    With ``rows_per_file``, no file holds more rows. A file in which cells hold
    line breaks can't be split by readers, so this bounds what one task reads.
    """
    w = df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower()).option("sep", sep)
    if quote_all:
        w = w.option("quoteAll", "true")
    if compression:
        w = w.option("compression", compression)
    if rows_per_file:
        w = w.option("maxRecordsPerFile", rows_per_file)
    w.csv(path)


def sink_csv_header(df: DataFrame, path: str) -> bool:
    """A CSV dataset headed by field names, overwriting; writes nothing for no rows.

    A dataset that an earlier run left at ``path`` is then overwritten by one
    without rows. Returns whether any rows were written.
    """
    if df.isEmpty():
        if table_exists(df.sparkSession, path):
            sink_csv(df, path, header=True, mode="overwrite")
        return False
    sink_csv(df, path, header=True, mode="overwrite")
    return True


def publish_table_and_csv(spark: SparkSession, df: DataFrame, table: str, csv_path: str) -> DataFrame:
    """Writes ``df`` as managed table ``table`` and as headerless CSV.

    Both are filled from the same files at the same time, so neither leaves
    the cluster idle at its end.
    """
    published = materialize(df, table.split(".")[1])
    run_together(spark, [lambda: replace_table(published, table), lambda: sink_csv(published, csv_path, header=False, mode="overwrite")])
    return published


def declare_csv_table(spark: SparkSession, name: str, schema: StructType, location: str,
                      header: bool = False, empty_as_null: bool = False) -> None:
    """Declares a catalog table over CSV files at ``location`` (data stays in place).

    Empty fields are read as empty text, or as null with ``empty_as_null``.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = {**CSV_READ_OPTIONS, "header": str(header).lower()}
    if empty_as_null:
        opts["nullValue"] = ""
    opt_sql = ", ".join(f"'{k}' '{v.replace(chr(92), chr(92) * 2)}'" for k, v in opts.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING csv OPTIONS ({opt_sql}) LOCATION '{location}'")
