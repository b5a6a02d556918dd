"""North Dakota and Montana monthly production: unify, validate, clean.

* ``unified_production`` - both states' production rows in one seven-column
  text layout, published as headerless CSV, a managed table and a text table.
* ``unified_production_validation`` - the rows that layout rejects, with a
  reason, so they can be quarantined instead of silently dropped.
* ``well_month_production`` - one clean row per well and month: numbers
  parsed, repeated rows and superseded Montana amendments removed, pools and
  formations summed. Most analytics read this table.
* ``montana_production_upsert`` - Montana well production merged into a
  table keyed by well, formation and month where later versions win.
* ``north_dakota_load`` - the North Dakota files as warehouse tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.functions import (
    digits_long,
    format_month_slash,
    is_blank,
    month_from_mdy,
    month_from_my,
    text_or_empty,
    upper_text,
)
from wellflow.operators.latest import latest_per_key, merge_latest
from wellflow.session import run_dir, warehouse_database
from wellflow.sinks.tables import declare_csv_table, publish_table_and_csv, sink_table
from wellflow.tables import read_table

UNIFIED_COLUMNS = ["API_NO", "POOL", "DATE", "OILBBL", "WATERBBL", "GASMCF", "DAYSPRODUCED"]
ND_PRODUCTION_COLUMNS = ["File_No", "API_No", "Pool", "Date", "BBLS_Oil", "BBLS_Water", "MCF_Gas",
                         "Days_Produced", "Oil_Sold", "MCF_Sold", "MCF_Flared"]
MT_PRODUCTION_COLUMNS = ["rpt_date", "API_WELLNO", "ST_FMTN_CD", "Name_", "Lease_Unit", "OPNO", "CoName",
                         "BBLS_OIL_COND", "MCF_GAS", "BBLS_WTR", "DAYS_PROD", "AMND_RPT", "STATUS", "dt_mod"]
# A Montana amendment supersedes earlier versions of the same well, formation and
# month: the greatest dt_mod wins, then these report fields compared as text.
MT_VERSION_ORDER = ["dt_mod", "AMND_RPT", "BBLS_OIL_COND", "MCF_GAS", "BBLS_WTR", "DAYS_PROD"]
MT_VERSION_KEY = ["API_WELLNO", "ST_FMTN_CD", "month"]
WELL_MONTH_COLUMNS = ["api_no", "month", "state", "oil_bbl", "gas_mcf", "water_bbl", "days_produced"]


# ---------------------------------------------------------------- acceptance

def nd_accepted(nd: DataFrame) -> DataFrame:
    """North Dakota rows with an API number and a valid ``M-yyyy`` month, plus ``month``."""
    return (nd.withColumn("month", month_from_my("Date"))
            .where(~is_blank("API_No") & F.col("month").isNotNull()))


def mt_accepted(mt: DataFrame) -> DataFrame:
    """Montana rows with an API number and a valid ``M/d/yyyy`` report date, plus ``month``."""
    return (mt.withColumn("month", month_from_mdy("rpt_date"))
            .where(~is_blank("API_WELLNO") & F.col("month").isNotNull()))


def unify_production(nd: DataFrame, mt: DataFrame) -> DataFrame:
    """Both states in the seven-column text layout; every accepted row kept."""
    nd_rows = nd_accepted(nd).select(
        F.col("API_No").alias("API_NO"),
        text_or_empty("Pool").alias("POOL"),
        format_month_slash("month").alias("DATE"),
        upper_text("BBLS_Oil").alias("OILBBL"),
        upper_text("BBLS_Water").alias("WATERBBL"),
        upper_text("MCF_Gas").alias("GASMCF"),
        upper_text("Days_Produced").alias("DAYSPRODUCED"),
    )
    mt_rows = mt_accepted(mt).select(
        F.upper("API_WELLNO").alias("API_NO"),
        F.lit("").alias("POOL"),
        format_month_slash("month").alias("DATE"),
        upper_text("BBLS_OIL_COND").alias("OILBBL"),
        upper_text("BBLS_WTR").alias("WATERBBL"),
        upper_text("MCF_GAS").alias("GASMCF"),
        upper_text("DAYS_PROD").alias("DAYSPRODUCED"),
    )
    return nd_rows.unionByName(mt_rows)


def rejected_production(nd: DataFrame, mt: DataFrame) -> DataFrame:
    """Rows the unified layout rejects, with ``missing_api`` or ``bad_date``."""
    def reasons(df, table, api, date, month):
        reason = (F.when(is_blank(api), F.lit("missing_api"))
                  .when(month.isNull(), F.lit("bad_date")))
        return (df.select(F.lit(table).alias("source_table"), F.col(api).alias("api_raw"),
                          F.col(date).alias("date_raw"), reason.alias("reason"))
                .where(F.col("reason").isNotNull()))
    return (reasons(nd, "nd_production", "API_No", "Date", month_from_my("Date"))
            .unionByName(reasons(mt, "mt_well_production", "API_WELLNO", "rpt_date",
                                 month_from_mdy("rpt_date"))))


# ------------------------------------------------------------ well x month

def mt_latest_versions(mt: DataFrame, *columns: str) -> DataFrame:
    """Accepted Montana rows, one per (well, formation, month): the latest version.

    Besides the key and the fields that order the versions, only ``columns`` are kept and shuffled.
    """
    return latest_per_key(mt_accepted(mt).select(*MT_VERSION_KEY, *MT_VERSION_ORDER, *columns), MT_VERSION_KEY, MT_VERSION_ORDER)


def build_well_month(nd: DataFrame, mt: DataFrame) -> DataFrame:
    """One row per (api_no, month) with summed volumes from both states.

    Every step is an aggregate that Spark combines map-side before its
    shuffle: repeated rows, superseded versions and pools collapse where they
    are read, so a well or a group of copies holding a large share of the
    rows never lands whole in one task. Per-well work downstream starts from
    this table, where a well has at most one row per month.
    """
    # The month and the trimmed number follow from other columns, so they are added after the shuffles.
    nd_rows = (nd_accepted(nd)
               .withColumn("API_No", F.trim("API_No"))
               .select(*ND_PRODUCTION_COLUMNS).distinct()
               .select(F.col("API_No").alias("api_no"), month_from_my("Date").alias("month"), F.lit("ND").alias("state"),
                       digits_long("BBLS_Oil").alias("oil"), digits_long("MCF_Gas").alias("gas"),
                       digits_long("BBLS_Water").alias("water"),
                       digits_long("Days_Produced").alias("days")))
    # The version's keys and order hold the volumes too; other columns never reach the shuffle.
    mt_rows = (mt_latest_versions(mt)
               .select(F.trim("API_WELLNO").alias("api_no"), "month", F.lit("MT").alias("state"),
                       digits_long("BBLS_OIL_COND").alias("oil"), digits_long("MCF_GAS").alias("gas"),
                       digits_long("BBLS_WTR").alias("water"), digits_long("DAYS_PROD").alias("days")))

    def monthly(rows):
        return rows.groupBy("api_no", "month", "state").agg(
            F.sum("oil").alias("oil_bbl"), F.sum("gas").alias("gas_mcf"),
            F.sum("water").alias("water_bbl"), F.max("days").alias("days_produced"))
    return monthly(nd_rows).unionByName(monthly(mt_rows)).select(*WELL_MONTH_COLUMNS)


def load_well_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-month table built from the raw tables in ``data_dir``."""
    return build_well_month(read_table(spark, data_dir, "nd_production"),
                            read_table(spark, data_dir, "mt_well_production"))


def well_month_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean monthly volumes per well across both states."""
    return load_well_month(spark, data_dir)


# ---------------------------------------------------------------- publishing

def publish_unified_production(spark: SparkSession, df: DataFrame, out_root: str,
                               database: str = "wellflow") -> DataFrame:
    """Writes the managed table, headerless CSV and CSV text table; returns the table."""
    db = warehouse_database(spark, database)
    name = "north_dakota_montana_production"
    table = publish_table_and_csv(spark, df, f"{db}.{name}", f"{out_root}/csv/{name}")
    declare_csv_table(spark, f"{db}.{name}_csv", table.schema, f"{out_root}/csv/{name}")
    return table


def unified_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified North Dakota and Montana production, published and read back."""
    df = unify_production(read_table(spark, data_dir, "nd_production"),
                          read_table(spark, data_dir, "mt_well_production"))
    return publish_unified_production(spark, df, run_dir(spark, "unified_production"))


def unified_production_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes accepted rows and quarantines rejected rows with a reason.

    Accepted rows go to the unified production table; rejected rows go to the
    managed table ``north_dakota_montana_production_quarantine``.
    """
    nd = read_table(spark, data_dir, "nd_production")
    mt = read_table(spark, data_dir, "mt_well_production")
    out = run_dir(spark, "unified_production_validation")
    publish_unified_production(spark, unify_production(nd, mt), out)
    db = warehouse_database(spark, "wellflow")
    return sink_table(rejected_production(nd, mt), f"{db}.north_dakota_montana_production_quarantine")


def montana_production_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Montana well production merged into a keyed table; later versions replace earlier.

    ``target`` is the table's folder; without one the run starts a new table.
    """
    mt = read_table(spark, data_dir, "mt_well_production")
    target = target or run_dir(spark, "montana_production_upsert")
    batch = mt_accepted(mt).select("month", *MT_PRODUCTION_COLUMNS)
    merge_latest(spark, batch, target, MT_VERSION_KEY, MT_VERSION_ORDER, "month")
    return spark.read.parquet(target).select("month", *MT_PRODUCTION_COLUMNS)


def north_dakota_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """North Dakota well index and production as warehouse tables (replaced on re-run)."""
    db = warehouse_database(spark, "wellflow_nd")
    sink_table(read_table(spark, data_dir, "nd_well_index"), f"{db}.north_dakota_well_index")
    production = read_table(spark, data_dir, "nd_production").toDF(*ND_PRODUCTION_COLUMNS)
    return sink_table(production, f"{db}.north_dakota_production")
