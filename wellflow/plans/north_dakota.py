"""North Dakota production jobs: flaring by operator, pool ranking, pool quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellflow.functions import digits_long
from wellflow.plans.production import nd_accepted
from wellflow.tables import read_table


def _nd_unique(spark, data_dir) -> DataFrame:
    """Accepted production rows, exact repeats counted once."""
    nd = read_table(spark, data_dir, "nd_production")
    return nd_accepted(nd.dropDuplicates())


def north_dakota_flaring_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of produced gas flared per current operator and month."""
    idx = (read_table(spark, data_dir, "nd_well_index")
           .select("API_No", F.upper(F.trim("CurrentOperator")).alias("operator"))
           .where(F.col("operator").isNotNull()))
    rows = _nd_unique(spark, data_dir).join(idx, "API_No")
    agg = rows.groupBy("operator", "month").agg(
        F.coalesce(F.sum(digits_long("MCF_Gas")), F.lit(0).cast("long")).alias("gas_mcf"),
        F.coalesce(F.sum(digits_long("MCF_Flared")), F.lit(0).cast("long")).alias("flared_mcf"),
        F.countDistinct("API_No").alias("wells"))
    return agg.withColumn("flared_pct", F.try_divide(100.0 * F.col("flared_mcf"), F.col("gas_mcf")))


def pool_production_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools ranked by oil produced per year; pool names trimmed and upper-cased."""
    rows = _nd_unique(spark, data_dir)
    per = rows.groupBy(F.year("month").alias("year"), F.upper(F.trim("Pool")).alias("pool")).agg(
        F.coalesce(F.sum(digits_long("BBLS_Oil")), F.lit(0).cast("long")).alias("oil_bbl"),
        F.countDistinct(F.trim("API_No")).alias("wells"))
    w = Window.partitionBy("year").orderBy(F.desc("oil_bbl"))
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def approx_oil_quantiles_by_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly oil per pool (rank error < 0.01%)."""
    nd = read_table(spark, data_dir, "nd_production")
    vals = nd.select(F.upper(F.trim("Pool")).alias("pool"), digits_long("BBLS_Oil").alias("v")).where(
        F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9], 10000)
    return (vals.groupBy("pool").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("pool", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
