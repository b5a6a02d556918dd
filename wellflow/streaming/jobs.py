"""Structured Streaming jobs that keep published tables current.

Each job reads newly landed Parquet files of a table from a folder, keeps
its progress in a checkpoint folder and writes to a target folder, so a
stopped job resumes where it left off with nothing lost or written twice:

* appends go through Spark's file sink, whose commit log makes each
  micro-batch's output appear exactly once;
* keyed updates go through ``foreachBatch`` into idempotent merges, so a
  micro-batch replayed after a failure changes nothing.

Jobs run until the files present are consumed (``availableNow``); the same
functions serve continuous triggers. All files that have landed since the last
micro-batch are taken together, so catching up costs one merge into a keyed
table, however many files there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellflow.functions import date_from_mdy, digits_long
from wellflow.operators.latest import merge_latest, only_partitions, table_exists
from wellflow.plans.montana import operator_monthly
from wellflow.plans.production import (
    MT_PRODUCTION_COLUMNS,
    MT_VERSION_KEY,
    MT_VERSION_ORDER,
    mt_accepted,
    unify_production,
)
from wellflow.plans.reports import merge_report_batch, read_report_store
from wellflow.session import run_dir, staged


#: Keeps what a stream remembers on the executors' disks with a bounded cache, so that it may outgrow their memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                 schema: StructType | str | None = None) -> DataFrame:
    """New Parquet files of table ``name`` landing in ``folder``: single files or
    folders of part files, each called ``<name>*.parquet``.

    A micro-batch takes all new files, or ``files_per_batch`` of them where the
    order of arrival counts. Without ``schema``, it is read from the files
    already there; give it to start on an empty folder.
    """
    if schema is None:
        schema = spark.read.parquet(f"{folder}/{name}*.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name}*.parquet")


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the streams started in the block; what was set before comes back after it."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


ND_PRODUCTION_SCHEMA = ", ".join(f"`{c}` string" for c in (
    "File_No", "API_No", "Pool", "Date", "BBLS_Oil", "BBLS_Water", "MCF_Gas", "Days_Produced", "Oil_Sold",
    "MCF_Sold", "MCF_Flared"))
MT_PRODUCTION_SCHEMA = ", ".join(f"`{c}` string" for c in MT_PRODUCTION_COLUMNS)


def keep_unified_production(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Appends accepted North Dakota and Montana rows to the unified production table.

    Either state's files may be absent so far; the stream picks them up when
    they land.
    """
    nd = stream_table(spark, folder, "nd_production", schema=ND_PRODUCTION_SCHEMA)
    mt = stream_table(spark, folder, "mt_well_production", schema=MT_PRODUCTION_SCHEMA)
    rows = unify_production(nd, mt)
    _run(rows.writeStream.format("parquet").option("path", f"{out}/north_dakota_montana_production")
         .outputMode("append"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/north_dakota_montana_production")


def streaming_unified_production(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The unified production table kept current from the tables' folder; ``target`` is the folder to go on from."""
    return keep_unified_production(spark, data_dir, target or run_dir(spark, "streaming_unified_production"))


def suppress_duplicates(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Passes North Dakota rows on the first time each distinct row arrives.

    The rows already delivered are remembered in the stream's state store,
    which is kept in the checkpoint, so restarts do not emit them again.
    """
    nd = stream_table(spark, folder, "nd_production")
    with _settings(spark, STATE_ON_DISK):
        _run(nd.dropDuplicates().writeStream.format("parquet").option("path", f"{out}/rows")
             .outputMode("append"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


def streaming_duplicate_suppression(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """North Dakota rows passed on once each from the tables' folder; ``target`` is the folder to go on from."""
    return suppress_duplicates(spark, data_dir, target or run_dir(spark, "streaming_duplicate_suppression"))


def keep_operator_totals(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Operator-month totals kept current while well reports and amendments arrive.

    Each micro-batch is merged into a table keyed by well, formation and
    month (latest version wins); the months it touched are then re-totalled
    from that table and replaced in the totals table. Totals can therefore go
    down when an amendment restates a volume.
    """
    versions, totals = f"{out}/versions", f"{out}/totals"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = mt_accepted(batch).select("month", *MT_PRODUCTION_COLUMNS)
        merge_latest(spark, rows, versions, MT_VERSION_KEY, MT_VERSION_ORDER, "month")
        touched = rows.select("month").distinct()
        current = only_partitions(spark.read.parquet(versions), rows, "month")
        # A month that an amendment left without any operator keeps a row that says so.
        totals_now = touched.join(operator_monthly(current), "month", "left")
        with staged(totals_now, "operator_totals") as fresh:
            (fresh.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month").parquet(totals))

    _run(stream_table(spark, folder, "mt_well_production").writeStream.foreachBatch(merge),
         f"{out}/checkpoint")
    if not table_exists(spark, totals):
        return spark.createDataFrame([], "OPNO string, month date, oil_bbl bigint, gas_mcf bigint, "
                                         "water_bbl bigint, wells bigint")
    return spark.read.parquet(totals).where("wells IS NOT NULL").select("OPNO", "month", "oil_bbl", "gas_mcf", "water_bbl", "wells")


def streaming_operator_monthly_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Montana operator-month totals kept current from the tables' folder; ``target`` is the folder to go on from."""
    return keep_operator_totals(spark, data_dir, target or run_dir(spark, "streaming_operator_monthly_totals"))


def keep_report_store(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Parsed lease-report rows kept current while report files are delivered."""
    store = f"{out}/store"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_report_batch(spark, batch, store)

    _run(stream_table(spark, folder, "report_files").writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return read_report_store(spark, store)


def streaming_report_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Lease-report rows kept current from the tables' folder; ``target`` is the folder to go on from."""
    return keep_report_store(spark, data_dir, target or run_dir(spark, "streaming_report_ingest"))


def late_report_windows(reports: DataFrame, delay: str = "62 days") -> DataFrame:
    """Monthly production per report month from a stream of Montana well reports.

    The report month is the event time. With the watermark ``delay`` behind
    the latest month seen, a month's totals are final once the watermark
    passes it; reports for months already behind the watermark are dropped.
    The first report of a well, formation and month counts; amendments that
    repeat it do not add to it.
    """
    month = F.to_timestamp(F.trunc(date_from_mdy("rpt_date"), "month"))
    rows = (reports.select(month.alias("month"), "BBLS_OIL_COND", "MCF_GAS", "BBLS_WTR", "API_WELLNO", "ST_FMTN_CD")
            .where(F.col("month").isNotNull()))

    def total(volume: str) -> Column:
        return F.coalesce(F.sum(digits_long(volume)), F.lit(0).cast("long"))

    # One task reads a small file, so volumes are parsed only after the reports are dealt out by well.
    return (rows.withWatermark("month", delay).dropDuplicates(["API_WELLNO", "ST_FMTN_CD", "month"]).groupBy("month")
            .agg(F.count(F.lit(1)).alias("reports"), total("BBLS_OIL_COND").alias("oil_bbl"),
                 total("MCF_GAS").alias("gas_mcf"), total("BBLS_WTR").alias("water_bbl")))


def keep_late_report_windows(spark: SparkSession, folder: str, out: str, delay: str = "62 days") -> DataFrame:
    """Writes closed monthly windows (append mode) from reports landing in ``folder``.

    Each file is a micro-batch, and each micro-batch saves every part of the
    state, however little is in it. So a new stream has no more parts than the
    cluster runs tasks at once; one that goes on keeps the parts it has.
    """
    stream = stream_table(spark, folder, "mt_well_production", files_per_batch=1)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    with _settings(spark, {"spark.sql.shuffle.partitions": str(parts)}):
        _run(late_report_windows(stream, delay).writeStream.format("parquet").option("path", f"{out}/windows")
             .outputMode("append"), f"{out}/checkpoint")
    if not table_exists(spark, f"{out}/windows"):
        return spark.createDataFrame([], "month timestamp, reports bigint, oil_bbl bigint, gas_mcf bigint, "
                                         "water_bbl bigint")
    return spark.read.parquet(f"{out}/windows")
