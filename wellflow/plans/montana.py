"""Montana well and lease-unit jobs.

Well production rows are used in their merged form: one row per well,
formation and month, the latest version winning (see
``wellflow.plans.production``). Lease-unit production is reported by the
unit itself and need not equal the sum of its wells, which is what the
reconciliation and allocation jobs look at. One large unit holds about a
tenth of all rows; every job aggregates by (unit, month) before any join,
so that unit is spread over its months instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellflow.functions import digits_long, is_blank, month_from_mdy, normalize_api
from wellflow.operators.components import connected_components
from wellflow.operators.runs import number_runs
from wellflow.plans.production import MT_VERSION_KEY, MT_VERSION_ORDER, mt_accepted, mt_latest_versions
from wellflow.tables import counted, read_table


def _mt(spark, data_dir):
    return read_table(spark, data_dir, "mt_well_production")


def lease_unit_months(lease: DataFrame) -> DataFrame:
    """Lease-unit oil per (Lease_Unit, month): exact repeats once, other rows summed.

    Both steps are aggregates combined map-side, so repeated rows collapse
    before they are shuffled.
    """
    rows = (lease.where(~is_blank("Lease_Unit"))
            .withColumn("month", month_from_mdy("Rpt_Date"))
            .where(F.col("month").isNotNull()))
    return (rows.dropDuplicates(lease.columns + ["month"])
            .groupBy("Lease_Unit", "month")
            .agg(F.sum(digits_long("Oil_Prod")).alias("lease_oil_bbl")))


def operator_monthly(kept: DataFrame) -> DataFrame:
    """Oil, gas, water and reporting wells per operator number and month."""
    return (kept.where(F.col("OPNO").isNotNull())
            .groupBy("OPNO", "month")
            .agg(F.coalesce(F.sum(digits_long("BBLS_OIL_COND")), F.lit(0).cast("long")).alias("oil_bbl"),
                 F.coalesce(F.sum(digits_long("MCF_GAS")), F.lit(0).cast("long")).alias("gas_mcf"),
                 F.coalesce(F.sum(digits_long("BBLS_WTR")), F.lit(0).cast("long")).alias("water_bbl"),
                 F.countDistinct("API_WELLNO").alias("wells")))


def montana_operator_monthly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Montana oil, gas, water and reporting wells per operator number and month."""
    return operator_monthly(mt_latest_versions(_mt(spark, data_dir), "OPNO"))


def montana_lease_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lease-unit reported oil against the sum of its wells' oil, per month."""
    lease = lease_unit_months(read_table(spark, data_dir, "mt_lease_production"))
    wells = (mt_latest_versions(_mt(spark, data_dir), "Lease_Unit")
             .groupBy("Lease_Unit", "month")
             .agg(F.sum(digits_long("BBLS_OIL_COND")).alias("wells_oil_bbl"),
                  F.countDistinct("API_WELLNO").alias("wells")))
    return (lease.join(wells, ["Lease_Unit", "month"], "full")
            .select("Lease_Unit", "month", "lease_oil_bbl", "wells_oil_bbl",
                    (F.col("lease_oil_bbl") - F.col("wells_oil_bbl")).alias("diff_bbl"),
                    F.coalesce("wells", F.lit(0)).alias("wells")))


def montana_lease_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit-month's reported oil split over its wells in proportion to their own oil."""
    lease = lease_unit_months(read_table(spark, data_dir, "mt_lease_production")).where(
        F.col("lease_oil_bbl").isNotNull())
    own = (mt_latest_versions(_mt(spark, data_dir), "Lease_Unit")
           .groupBy("Lease_Unit", "month", "API_WELLNO")
           .agg(F.coalesce(F.sum(digits_long("BBLS_OIL_COND")), F.lit(0).cast("long")).alias("own_oil_bbl")))
    unit = Window.partitionBy("Lease_Unit", "month")
    total = F.sum("own_oil_bbl").over(unit)
    n = F.count(F.lit(1)).over(unit)
    alloc = F.when(total == 0, F.col("lease_oil_bbl") / n).otherwise(
        F.col("lease_oil_bbl") * F.col("own_oil_bbl") / total)
    return (own.join(lease, ["Lease_Unit", "month"])
            .select("Lease_Unit", "month", "API_WELLNO", "own_oil_bbl",
                    alloc.cast("double").alias("allocated_oil_bbl")))


def montana_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why wells drop out of the four-way history join: presence in each input."""
    mt = _mt(spark, data_dir).where(~is_blank("API_WELLNO") & (F.col("API_WELLNO") != ""))
    lease_keys = (read_table(spark, data_dir, "mt_lease_production")
                  .select("Lease_Unit", F.col("Rpt_Date").alias("rpt_date")).distinct()
                  .withColumn("_m", F.lit(1)))
    per_well = (mt.select("API_WELLNO", "Lease_Unit", "rpt_date")
                .join(lease_keys, ["Lease_Unit", "rpt_date"], "left")
                .groupBy("API_WELLNO")
                .agg(F.count(F.lit(1)).alias("production_rows"),
                     F.count("_m").alias("lease_matched_rows")))

    def present(df, col, flag):
        return df.select(col.alias("API_WELLNO")).distinct().withColumn(flag, F.lit(True))
    wd = present(read_table(spark, data_dir, "mt_well_data"), F.col("API_WellNo"), "in_well_data")
    se = present(read_table(spark, data_dir, "mt_well_search"), normalize_api("API_NO"), "in_search")
    su = present(read_table(spark, data_dir, "mt_well_surface"), normalize_api("API"), "in_surface")
    out = per_well.join(wd, "API_WELLNO", "left").join(se, "API_WELLNO", "left").join(su, "API_WELLNO", "left")
    return out.select("API_WELLNO",
                      F.coalesce("in_well_data", F.lit(False)).alias("in_well_data"),
                      F.coalesce("in_search", F.lit(False)).alias("in_search"),
                      F.coalesce("in_surface", F.lit(False)).alias("in_surface"),
                      "production_rows", "lease_matched_rows")


def history_production(prod: DataFrame, lease: DataFrame, wells: DataFrame, search: DataFrame) -> DataFrame:
    """The four-way Montana history join: well production with its lease unit's
    production for the same report date (raw text), the well master and the
    search listing (API numbers with dashes removed). Inner joins throughout."""
    p = prod.alias("p")
    le = lease.alias("l")
    w = wells.alias("w")
    s = search.withColumn("API_NO", normalize_api("API_NO")).alias("s")
    j = (p.join(le, (F.col("p.Lease_Unit") == F.col("l.Lease_Unit")) & (F.col("p.rpt_date") == F.col("l.Rpt_Date")))
         .join(w, F.col("p.API_WELLNO") == F.col("w.API_WellNo"))
         .join(s, F.col("p.API_WELLNO") == F.col("s.API_NO")))
    lease_cols = [c for c in lease.columns if c not in ("Lease_Unit", "Rpt_Date")]
    well_cols = [c for c in wells.columns if c not in ("API_WellNo", "OpNo", "CoName", "Wh_Cnty")]
    search_cols = ["API_NO", "County", "Field", "Dt_Spud", "Wh_TR", "Elev_Gr", "Elev_DF", "PB_MD",
                   "NextInspection", "Cnty", "OrigTyp"]
    return j.select([F.col(f"p.{c}") for c in prod.columns]
                    + [F.col(f"l.{c}") for c in lease_cols]
                    + [F.col(f"w.{c}") for c in well_cols]
                    + [F.col(f"s.{c}").alias(f"search_{c}") for c in search_cols])


def montana_history_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-way Montana history join over the raw tables."""
    tables = (read_table(spark, data_dir, f"mt_{t}") for t in ("well_production", "lease_production", "well_data", "well_search"))
    return counted(history_production(*tables), "montana_history_production")


def well_lease_unit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive periods during which each well reported under one lease unit."""
    pairs = (_mt(spark, data_dir)
             .withColumn("month", month_from_mdy("rpt_date"))
             .where(~is_blank("API_WELLNO") & F.col("month").isNotNull())
             .select("API_WELLNO", "month", "Lease_Unit").distinct())
    runs = number_runs(pairs, ["API_WELLNO"], ["month", "Lease_Unit"], "Lease_Unit")
    return (runs.groupBy("API_WELLNO", "run")
            .agg(F.first("Lease_Unit").alias("Lease_Unit"), F.min("month").alias("first_month"),
                 F.max("month").alias("last_month"), F.countDistinct("month").alias("months"))
            .select("API_WELLNO", "Lease_Unit", "first_month", "last_month", "months"))


def well_lease_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells and lease units linked through shared production reports, as groups."""
    mt = _mt(spark, data_dir)
    wells = mt.where(~is_blank("API_WELLNO")).select("API_WELLNO").distinct()
    # Units sort before wells ("0" < "1"), so a component's smallest node is its smallest unit.
    edges = (mt.where(~is_blank("API_WELLNO") & ~is_blank("Lease_Unit"))
             .select(F.concat(F.lit("1"), "API_WELLNO").alias("src"),
                     F.concat(F.lit("0"), "Lease_Unit").alias("dst")).distinct())
    nodes = wells.select(F.concat(F.lit("1"), "API_WELLNO").alias("node"))
    comp = connected_components(edges, nodes)
    well_comp = (comp.where(F.col("node").startswith("1"))
                 .select(F.expr("substring(node, 2)").alias("API_WELLNO"), "component"))
    sizes = well_comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_wells"))
    return well_comp.join(sizes, "component").select(
        "API_WELLNO",
        F.when(F.col("component").startswith("0"), F.expr("substring(component, 2)")).alias("group_id"),
        "group_wells")


def volume_restatements(mt: DataFrame) -> DataFrame:
    """Original and final volumes of each (well, formation, month) that amendments changed.

    The final row is the latest version, the original one the latest that is no
    amendment (``AMND_RPT`` N). Both come from one aggregate, combined map-side.
    """
    volumes = {"oil_bbl": "BBLS_OIL_COND", "gas_mcf": "MCF_GAS", "water_bbl": "BBLS_WTR"}
    version = F.struct(*MT_VERSION_ORDER)
    both = mt_accepted(mt).groupBy(*MT_VERSION_KEY).agg(
        F.max(version).alias("final"), F.max(F.when(F.col("AMND_RPT") == "N", version)).alias("original"))
    sides = {f"{side}_{name}": digits_long(f"{side}.{c}") for name, c in volumes.items() for side in ("original", "final")}
    changed = reduce(or_, [~F.col(f"original_{name}").eqNullSafe(F.col(f"final_{name}")) for name in volumes])
    return (both.where(F.col("original").isNotNull())
            .select(*MT_VERSION_KEY, *[v.alias(name) for name, v in sides.items()], F.col("final.dt_mod").alias("dt_mod"))
            .where(changed))


def montana_volume_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Montana well volumes that amended reports changed after they were first published."""
    return volume_restatements(_mt(spark, data_dir))
