"""Report-file jobs: ingest, audit, consolidate, join, merge and stage.

Report files arrive as rows of ``report_files`` (path, load time, whole
text); a path can be delivered again later with restated numbers, and the
latest delivery of each path is the one that counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from wellflow.functions import digits_long
from wellflow.operators import reports as R
from wellflow.plans.texas import gas_mcf, liquid_bbl
from wellflow.session import materialize, run_dir, staged
from wellflow.sinks.versions import read_current, replace_reports
from wellflow.sources.report_tree import list_report_tree, scan_report_tree
from wellflow.tables import counted, read_table

MONTH_YEAR = r"(?i)^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) ([0-9]{4})$"

LEASE_SCHEMA = StructType(
    [StructField("Date", StringType())]
    + [StructField(c, LongType()) for c in ("MCFProduction", "MCFDis", "BBLProduction", "BBLDis")]
    + [StructField("OperName", StringType()), StructField("OperNo", LongType()),
       StructField("FieldName", StringType()), StructField("FieldNo", LongType())]
    + [StructField(c, StringType()) for c in ("LeaseNo", "LeaseName", "WellType", "District")])


STORE_SCHEMA = StructType(LEASE_SCHEMA.fields + [StructField("source_file", StringType())])


#: The consolidated dataset of each kind of row.
CSV_NAMES = {kind: f"sum_{kind}" for kind in ("production", "lease", "disposition_oil", "disposition_gas")}


def _latest(spark, data_dir) -> DataFrame:
    return R.latest_versions(read_table(spark, data_dir, "report_files"))


def production_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lease line of the latest production reports."""
    return R.production_rows(_latest(spark, data_dir)).select(*R.PRODUCTION_COLUMNS)


def lease_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lease-month of the latest lease reports."""
    return R.lease_rows(_latest(spark, data_dir)).select(*R.LEASE_COLUMNS)


def oil_disposition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month of the latest disposition reports of oil leases."""
    return R.disposition_rows(_latest(spark, data_dir), "Oil").select(*R.OIL_DISPOSITION_COLUMNS)


def gas_disposition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month of the latest disposition reports of gas leases."""
    return R.disposition_rows(_latest(spark, data_dir), "Gas").select(*R.GAS_DISPOSITION_COLUMNS)


def report_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file: preamble closed, detail rows kept, Total row present."""
    files = _latest(spark, data_dir)
    out = None
    for kind in R.KINDS:
        a = R.audit(R.of_kind(files, kind), kind)
        out = a if out is None else out.unionByName(a)
    return out


def report_production_lease_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator and lease name from lease reports attached to production report lines."""
    files = _latest(spark, data_dir)
    p = R.production_rows(files).select("District", "Date", "LeaseNo", "WellNo", "WellType")
    le = R.lease_rows(files).select("District", "Date", "LeaseNo", "OperNo", "OperName", "LeaseName")
    joined = p.join(le, ["District", "LeaseNo", "Date"]).select(
        "District", "Date", "LeaseNo", "WellNo", "WellType", "OperNo", "OperName", "LeaseName")
    return counted(joined, "report_production_lease_join")


def report_file_kinds_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows delivered per report kind, district and month, to watch the feed.

    Every delivery counts in the month it was loaded, also when its path is
    delivered again. A production report counts in each district it names.
    """
    files = read_table(spark, data_dir, "report_files")
    each = [R.delivery_rows(R.of_kind(files, kind), kind).withColumn("kind", F.lit(kind.name)) for kind in R.KINDS]
    return (reduce(DataFrame.unionByName, each)
            .groupBy("kind", "district", F.trunc("loaded_at", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("long").alias("rows")))


def _year(date_col: str = "Date") -> F.Column:
    return F.regexp_extract(F.col(date_col), MONTH_YEAR, 2).try_cast("int")


def lease_report_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly production and disposition per lease from the lease reports."""
    rows = lease_report_ingest(spark, data_dir).withColumn("year", _year()).where(F.col("year").isNotNull())
    return rows.groupBy("District", "LeaseNo", "WellType", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("BBLProduction").alias("bbl_production"), F.sum("BBLDis").alias("bbl_disposition"),
        F.sum("MCFProduction").alias("mcf_production"), F.sum("MCFDis").alias("mcf_disposition"))


def compare_with_snapshot(rows: DataFrame, cycle: DataFrame) -> DataFrame:
    """Lease report rows beside the volumes that the lease-cycle snapshot holds for the same lease and month.

    Rows that name no lease or month are left out, repeated ones stay.
    ``status`` is ``missing`` without snapshot rows, ``equal`` or ``different``.
    """
    code = F.when(F.col("WellType") == "Oil", "O").when(F.col("WellType") == "Gas", "G")
    month = F.try_to_date(F.initcap(F.regexp_extract("Date", MONTH_YEAR, 0)), "MMM yyyy")
    key = ["OIL_GAS_CODE", "DISTRICT_NAME", "LEASE_NO", "month"]
    reported = rows.select(code.alias("OIL_GAS_CODE"), F.upper("District").alias("DISTRICT_NAME"), digits_long("LeaseNo").alias("LEASE_NO"),
                           month.alias("month"), F.col("BBLProduction").alias("report_bbl"), F.col("MCFProduction").alias("report_mcf")
                           ).where("OIL_GAS_CODE IS NOT NULL AND LEASE_NO IS NOT NULL AND month IS NOT NULL")
    held = (cycle.withColumn("month", F.try_to_date(F.col("CYCLE_YEAR_MONTH").cast("string"), "yyyyMM")).groupBy(*key)
            .agg(F.sum(liquid_bbl()).alias("snapshot_bbl"), F.sum(gas_mcf()).alias("snapshot_mcf")))
    same = (F.col("report_bbl") == F.col("snapshot_bbl")) & (F.col("report_mcf") == F.col("snapshot_mcf"))
    status = F.when(F.col("snapshot_bbl").isNull(), "missing").when(same, "equal").otherwise("different")
    return reported.join(held, key, "left").select(*key, "report_bbl", "snapshot_bbl", "report_mcf", "snapshot_mcf", status.alias("status"))


def lease_report_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the volumes in the lease reports against the Texas lease-cycle snapshot, month by month."""
    return compare_with_snapshot(lease_report_ingest(spark, data_dir), read_table(spark, data_dir, "tx_lease_cycle"))


OIL_CODES = [f"OilDis{i}" for i in range(10)] + ["OilDisNc"]


def oil_disposition_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil disposed per code, district and year, with each code's share."""
    rows = oil_disposition_ingest(spark, data_dir).withColumn("year", _year()).where(F.col("year").isNotNull())
    pairs = ", ".join(f"'{c}', `{c}`" for c in OIL_CODES)
    long = rows.select("District", "year", F.expr(f"stack({len(OIL_CODES)}, {pairs}) as (code, v)"))
    per = long.groupBy("District", "year", "code").agg(F.sum("v").alias("volume_bbl"))
    total = F.sum("volume_bbl").over(Window.partitionBy("District", "year"))
    return per.withColumn("share", F.try_divide(F.col("volume_bbl").cast("double"), total))


def consolidated_datasets(files: DataFrame) -> dict[str, DataFrame]:
    """The four report datasets, each with ``source_file``, from the given files."""
    return {
        "production": R.production_rows(files).select("source_file", *R.PRODUCTION_COLUMNS),
        "lease": R.lease_rows(files).select("source_file", *R.LEASE_COLUMNS),
        "disposition_oil": R.disposition_rows(files, "Oil").select("source_file", *R.OIL_DISPOSITION_COLUMNS),
        "disposition_gas": R.disposition_rows(files, "Gas").select("source_file", *R.GAS_DISPOSITION_COLUMNS),
    }


def write_consolidated(files: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Replaces the ``sum_<kind>`` CSV datasets in ``out_dir``, all at once, and returns their rows by kind.

    They have a header, and a kind without rows has no dataset.
    ``wellflow.sinks.versions.read_current_csv`` reads them.
    """
    spark, datasets = files.sparkSession, consolidated_datasets(files)
    replace_reports(spark, out_dir, {kind: (rows, None) for kind, rows in datasets.items()}, CSV_NAMES)
    return {kind: read_current(spark, out_dir, kind, rows.schema) for kind, rows in datasets.items()}


def consolidate_reports(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Writes the ``sum_<kind>`` datasets and returns rows contributed per (kind, source_file)."""
    return reduce(DataFrame.unionByName, [
        rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("kind"), "source_file", "rows")
        for kind, rows in write_consolidated(files, out_dir).items()])


def _control_totals(dataset: str, rows: DataFrame) -> DataFrame:
    """``files``, ``rows`` and ``volume`` (the sum of all volumes) of a dataset; no row for one without rows."""
    volumes = [f.name for f in rows.schema if isinstance(f.dataType, LongType) and f.name not in ("OperNo", "FieldNo")]
    volume = reduce(Column.__add__, [F.coalesce(F.col(c), F.lit(0)) for c in volumes])
    return rows.groupBy(F.lit(dataset).alias("dataset")).agg(
        F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"), F.sum(volume).alias("volume"))


def convert_report_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A folder tree of report files converted into the four ``sum_*`` CSV datasets.

    All subfolders are searched; other files are ignored. Returns control
    totals of each dataset that has rows: ``dataset``, ``files``, ``rows`` and
    ``volume``. Running it again on the same folder leaves the same datasets.
    """
    written = write_consolidated(scan_report_tree(spark, folder), out_dir or run_dir(spark, "convert_report_folder"))
    return reduce(DataFrame.unionByName, [_control_totals(f"sum_{kind}", rows) for kind, rows in written.items()])


#: What is known of a converted file: when it was last changed and its length then, whether it had been left alone
#: for a while when it was read, and a digest of its text.
LEDGER_SCHEMA = StructType([StructField("source_file", StringType()), StructField("loaded_at", TimestampNTZType()), StructField("length", LongType()),
                            StructField("settled", BooleanType()), StructField("digest", StringType())])
#: Changed files that are read by name; if there are more, the whole folder is read.
FILES_BY_NAME = 10_000


def convert_changed_reports(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Keeps the four ``sum_*`` datasets in ``out_dir`` equal to a full conversion of a folder tree of report files.

    Only files that are new or whose text has changed since they were last
    converted are converted, and only their rows replaced. Rows of files that
    have gone are removed. Files of unchanged length and time are not even
    read, unless they were so fresh when last read that a later change could
    bear the same time. Returns, for each report file present, ``source_file``,
    ``action`` ('new', 'changed' or 'unchanged') and the ``rows`` parsed from
    it in this run.
    """
    ledger = read_current(spark, out_dir, "ledger", LEDGER_SCHEMA)
    now = F.lit(dt.datetime.now(dt.UTC) - dt.timedelta(seconds=5)).cast("timestamp")
    known = ledger.select("source_file", F.struct("loaded_at", "length", "settled", "digest").alias("known"))
    listed = materialize(list_report_tree(spark, folder).withColumn("settled", F.col("changed_at") < now).join(known, "source_file", "left"), "reports_listed")
    same = F.col("known.settled") & (F.col("known.loaded_at") == F.col("loaded_at")) & (F.col("known.length") == F.col("length"))
    doubtful = listed.where(~F.coalesce(same, F.lit(False)))
    some = [r["path"] for r in doubtful.select("path").limit(FILES_BY_NAME + 1).collect()]
    texts = scan_report_tree(spark, folder, files=some if len(some) <= FILES_BY_NAME else None)
    read = materialize(texts.select("source_file", "body", F.sha2("body", 256).alias("digest")).join(
        doubtful.select("source_file", "loaded_at", "length", "settled", "known"), "source_file"), "reports_read")
    fresh = read.where(~F.col("digest").eqNullSafe(F.col("known.digest")))
    gone = ledger.join(listed, "source_file", "left_anti").select("source_file")
    replaced = materialize(fresh.select("source_file").union(gone), "reports_replaced")
    datasets = consolidated_datasets(fresh.select("source_file", "loaded_at", "body"))
    changes = {} if replaced.isEmpty() else {kind: (rows, replaced) for kind, rows in datasets.items()}
    if changes or not read.isEmpty():
        entries = read.select(*LEDGER_SCHEMA.fieldNames())
        replace_reports(spark, out_dir, changes | {"ledger": (entries, entries.select("source_file").union(gone))}, CSV_NAMES)
    parsed = reduce(DataFrame.union, [read_current(spark, out_dir, kind, rows.schema).select("source_file") for kind, rows in datasets.items()])
    rows = parsed.join(fresh, "source_file", "left_semi").groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    action = F.when(F.col("known").isNull(), "new").when(F.col("fresh"), "changed").otherwise("unchanged")
    found = listed.join(fresh.select("source_file", F.lit(True).alias("fresh")), "source_file", "left").join(rows, "source_file", "left")
    return materialize(found.select("source_file", action.alias("action"), F.coalesce("rows", F.lit(0)).alias("rows")), "reports_converted")


def report_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report tree converted into the four consolidated datasets."""
    out = run_dir(spark, "report_consolidation")
    return consolidate_reports(spark, _latest(spark, data_dir), out)


# ----------------------------------------------------------- batch merge

def merge_report_batch(spark: SparkSession, batch_files: DataFrame, store: str) -> None:
    """Merges one delivery batch of report files into a store of parsed lease rows.

    The store keeps whole reports in a fixed number of folders, and with them
    the delivery (``loaded_at``) that each file's rows come from. A file in the
    batch replaces its stored rows only when its delivery is newer than the
    stored one, so re-running a batch, or running batches out of order or
    grouped differently, leaves the same store. A file that now parses to no
    rows keeps none. Readers see a batch whole or not at all.
    """
    latest = R.latest_versions(batch_files)
    delivered = StructType([latest.schema["source_file"], latest.schema["loaded_at"]])
    known = read_current(spark, store, "deliveries", delivered).withColumnRenamed("loaded_at", "known")
    newer = latest.join(known, "source_file", "left").where(F.col("known").isNull() | (F.col("loaded_at") > F.col("known")))
    with staged(newer.drop("known"), "report_batch") as newer:
        if not newer.isEmpty():
            rows = R.lease_rows(newer).select(*R.LEASE_COLUMNS, "source_file")
            replace_reports(spark, store, {"lease": (rows, newer), "deliveries": (newer.select("source_file", "loaded_at"), newer)})


def read_report_store(spark: SparkSession, store: str) -> DataFrame:
    """Current lease rows of a store: 13 lease columns plus ``source_file``."""
    return read_current(spark, store, "lease", STORE_SCHEMA)


def report_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries merged in load order, one batch per calendar month of load time.

    Merging is independent of how deliveries are grouped into batches, so
    monthly batches give the same store as one batch per load time.
    """
    files = read_table(spark, data_dir, "report_files")
    store = run_dir(spark, "report_batch_merge")
    kind = files.schema["loaded_at"].dataType
    month = F.trunc("loaded_at", "month")
    # One row per month of deliveries. Months go to the scan as a range of load times, given as text
    # so that no time zone can shift them.
    batches = files.select(month.cast("string").alias("first"), F.add_months(month, 1).cast("string").alias("after")).distinct()
    for b in batches.where("first IS NOT NULL").orderBy("first").collect():
        merge_report_batch(spark, files.where((F.col("loaded_at") >= F.lit(b["first"]).cast(kind))
                                              & (F.col("loaded_at") < F.lit(b["after"]).cast(kind))), store)
    return read_report_store(spark, store)


# -------------------------------------------------------------- JSON staging

def _source_key() -> Column:
    """A folder name for a report whose path may be too long for one."""
    return F.sha2("source_file", 256)


def stage_json_by_source(rows: DataFrame, path: str) -> None:
    """Parsed rows as JSON Lines, one folder per source report, named by a digest of its path."""
    (rows.withColumn("source_key", _source_key()).repartition("source_key")
     .write.mode("overwrite").partitionBy("source_key").json(path))


def read_json_arrays(spark: SparkSession, path: str, schema: StructType, glob: str) -> DataFrame:
    """Files holding one JSON array of records, read with a fixed schema.

    Each file is parsed whole, with the JSON type of every value kept. A file
    that is not a complete array, or has a text where a number belongs or the
    reverse, yields no rows at all. Null and missing values fit every field.
    """
    record = StructType([StructField(f.name, VariantType()) for f in schema.fields])
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.from_json("value", ArrayType(record)).alias("records")))

    def fits(rec):
        ok = F.lit(True)
        for f in schema.fields:
            kind = "STRING" if isinstance(f.dataType, StringType) else "BIGINT"
            ok = ok & (rec[f.name].isNull() | F.schema_of_variant(rec[f.name]).isin(kind, "VOID"))
        return ok
    valid = files.where(F.col("records").isNotNull() & F.forall("records", fits))
    rec = valid.select("source_file", F.explode("records").alias("r"))
    return rec.select(*[F.col("r")[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], "source_file")


def read_staged_json(spark: SparkSession, path: str, schema: StructType = LEASE_SCHEMA,
                     array_glob: str = "lease*.json") -> DataFrame:
    """Staged rows read back with a fixed schema, plus ``source_file``.

    JSON Lines part files come from ``stage_json_by_source``; files holding one
    JSON array (named by ``array_glob``) are read too, each one whole or not
    at all (see ``read_json_arrays``).
    """
    staged_schema = StructType([*schema.fields, StructField("source_file", StringType())])
    lines = (spark.read.schema(staged_schema).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "part-*.json").json(path))
    arrays = read_json_arrays(spark, path, schema, array_glob)
    return lines.select(*schema.fieldNames(), "source_file").unionByName(arrays)


def report_json_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease rows staged as JSON per source report and loaded back into one table."""
    rows = R.lease_rows(_latest(spark, data_dir)).select(*R.LEASE_COLUMNS, "source_file")
    path = run_dir(spark, "report_json_staging")
    stage_json_by_source(rows, path)
    return read_staged_json(spark, path)
