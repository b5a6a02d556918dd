"""The unified well index and the reports built on it.

``unified_well_index`` publishes North Dakota and Montana wells in one
twenty-column text layout. A Montana well needs a row in the well master,
its latest production month, the surface listing and the search listing;
its lease number is the lease unit it reported under in its latest month,
with months compared as dates, not as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.functions import (
    date_from_mdy,
    date_from_ymd,
    decode_slant,
    format_mdy,
    format_month_text,
    is_blank,
    is_decimal_text,
    month_from_mdy,
    normalize_api,
    text_or_empty,
    upper_text,
)
from wellflow.operators.neighbors import k_nearest
from wellflow.plans.production import load_well_month
from wellflow.session import run_dir, warehouse_database
from wellflow.sinks.tables import declare_csv_table, publish_table_and_csv
from wellflow.tables import read_table

INDEX_COLUMNS = ["API_NO", "CURRENTOPERATOR", "CURRENTWELLNAME", "LEASENAME", "LEASENUMBER", "APPROVEDATE",
                 "SPUDDATE", "COMPLETIONDATE", "TD", "COUNTYNAME", "FIELDNAME", "PRODUCEDPOOLS",
                 "OILWATERGASCUMS", "IPTDATEOILWATERGAS", "SLANT", "LATITUDE", "LONGITUDE", "WELLTYPE",
                 "WELLSTATUS", "WELLSTATUSDATE"]


def mt_dated_production(mt: DataFrame) -> DataFrame:
    """Montana production rows with a well number and a valid report month."""
    return (mt.withColumn("month", month_from_mdy("rpt_date"))
            .where(~is_blank("API_WELLNO") & F.col("month").isNotNull()))


def latest_lease_unit(mt: DataFrame) -> DataFrame:
    """Every production row of a well in its latest month (ties all kept).

    The latest month is a grouped maximum (combined map-side) joined back to
    the rows, so a well with very many rows is split by the join's skew
    handling instead of being held whole by one window task.
    """
    rows = mt_dated_production(mt).select("API_WELLNO", "month", "Lease_Unit")
    last = rows.groupBy("API_WELLNO").agg(F.max("month").alias("month"))
    return rows.join(last, ["API_WELLNO", "month"], "left_semi")


def last_report_month(mt: DataFrame) -> DataFrame:
    """Latest month each Montana well reported, written ``MM/yyyy``."""
    return (mt_dated_production(mt).groupBy("API_WELLNO")
            .agg(format_month_text(F.max("month")).alias("Month")))


def nd_index_rows(nd_index: DataFrame) -> DataFrame:
    """North Dakota index rows in the twenty-column layout."""
    return nd_index.select(
        upper_text("API_No").alias("API_NO"),
        upper_text("CurrentOperator").alias("CURRENTOPERATOR"),
        upper_text("CurrentWellName").alias("CURRENTWELLNAME"),
        upper_text("LeaseName").alias("LEASENAME"),
        upper_text("LeaseNumber").alias("LEASENUMBER"),
        F.lit("").alias("APPROVEDATE"),
        format_mdy(date_from_mdy("SpudDate")).alias("SPUDDATE"),
        F.lit("").alias("COMPLETIONDATE"),
        upper_text("TD").alias("TD"),
        upper_text("CountyName").alias("COUNTYNAME"),
        upper_text("FieldName").alias("FIELDNAME"),
        upper_text("ProducedPools").alias("PRODUCEDPOOLS"),
        upper_text("OilWaterGasCums").alias("OILWATERGASCUMS"),
        upper_text("IPTDateOilWaterGas").alias("IPTDATEOILWATERGAS"),
        upper_text("Slant").alias("SLANT"),
        upper_text("Latitude").alias("LATITUDE"),
        upper_text("Longitude").alias("LONGITUDE"),
        upper_text("WellType").alias("WELLTYPE"),
        upper_text("WellStatus").alias("WELLSTATUS"),
        format_mdy(date_from_mdy("WellStatusDate")).alias("WELLSTATUSDATE"),
    )


def mt_index_rows(wells: DataFrame, latest: DataFrame, surface: DataFrame, search: DataFrame) -> DataFrame:
    """Montana wells present in all four inputs, one row per combination of matches."""
    w = wells.select(F.col("API_WellNo").alias("api"), "CoName", "Well_Nm", "Well_Typ", "Wl_Status",
                     "Slant", "Stat_Field", "Dt_APD", "Dt_Cmp", "DTD")
    lu = latest.select(F.col("API_WELLNO").alias("api"), "Lease_Unit")
    sf = surface.select(normalize_api("API").alias("api"), "Wh_Long", "Wh_Lat")
    se = search.select(normalize_api("API_NO").alias("api"), "County", "Dt_Spud")
    joined = w.join(lu, "api").join(sf, "api").join(se, "api")
    return joined.select(
        upper_text("api").alias("API_NO"),
        upper_text("CoName").alias("CURRENTOPERATOR"),
        upper_text("Well_Nm").alias("CURRENTWELLNAME"),
        F.lit("").alias("LEASENAME"),
        text_or_empty("Lease_Unit").alias("LEASENUMBER"),
        format_mdy(date_from_ymd("Dt_APD")).alias("APPROVEDATE"),
        format_mdy(date_from_mdy("Dt_Spud")).alias("SPUDDATE"),
        format_mdy(date_from_ymd("Dt_Cmp")).alias("COMPLETIONDATE"),
        upper_text("DTD").alias("TD"),
        upper_text("County").alias("COUNTYNAME"),
        upper_text("Stat_Field").alias("FIELDNAME"),
        F.lit("").alias("PRODUCEDPOOLS"),
        F.lit("").alias("OILWATERGASCUMS"),
        F.lit("").alias("IPTDATEOILWATERGAS"),
        upper_text(decode_slant("Slant")).alias("SLANT"),
        upper_text("Wh_Lat").alias("LATITUDE"),
        upper_text("Wh_Long").alias("LONGITUDE"),
        upper_text("Well_Typ").alias("WELLTYPE"),
        upper_text("Wl_Status").alias("WELLSTATUS"),
        F.lit("").alias("WELLSTATUSDATE"),
    )


def build_well_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both states' wells in the twenty-column layout (not yet published)."""
    nd = nd_index_rows(read_table(spark, data_dir, "nd_well_index"))
    mt = mt_index_rows(read_table(spark, data_dir, "mt_well_data"),
                       latest_lease_unit(read_table(spark, data_dir, "mt_well_production")),
                       read_table(spark, data_dir, "mt_well_surface"),
                       read_table(spark, data_dir, "mt_well_search"))
    return nd.unionByName(mt).where(F.col("API_NO") != "").select(*INDEX_COLUMNS)


def publish_well_index(spark: SparkSession, df: DataFrame, out_root: str,
                       database: str = "wellflow") -> DataFrame:
    """Writes the managed table, headerless CSV and CSV text table; returns the table."""
    db = warehouse_database(spark, database)
    name = "north_dakota_montana_index"
    table = publish_table_and_csv(spark, df, f"{db}.{name}", f"{out_root}/csv/{name}")
    declare_csv_table(spark, f"{db}.{name}_csv", table.schema, f"{out_root}/csv/{name}")
    return table


def unified_well_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified well index, published as CSV, managed table and text table."""
    return publish_well_index(spark, build_well_index(spark, data_dir), run_dir(spark, "unified_well_index"))


def montana_latest_lease_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Montana production row in its well's latest month."""
    return latest_lease_unit(read_table(spark, data_dir, "mt_well_production"))


def montana_last_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month each Montana well reported, compared as dates."""
    return last_report_month(read_table(spark, data_dir, "mt_well_production"))


def county_well_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wells per published county and well status."""
    return (build_well_index(spark, data_dir).groupBy("COUNTYNAME", "WELLSTATUS")
            .agg(F.countDistinct("API_NO").alias("wells")))


def well_index_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows, wells and rows missing spud date, coordinates, depth or status."""
    idx = build_well_index(spark, data_dir)
    state = (F.when(F.col("API_NO").startswith("33"), "ND")
             .when(F.col("API_NO").startswith("25"), "MT").otherwise("other"))
    bad_coord = ~(is_decimal_text("LATITUDE") & is_decimal_text("LONGITUDE"))
    return idx.groupBy(state.alias("state")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("API_NO").alias("wells"),
        F.count_if(F.col("SPUDDATE") == "").alias("missing_spud"),
        F.count_if(bad_coord).alias("missing_coordinates"),
        F.count_if(~F.col("TD").rlike("^[0-9]+$")).alias("missing_td"),
        F.count_if(F.col("WELLSTATUS") == "").alias("missing_status"),
    )


def well_locations(index: DataFrame) -> DataFrame:
    """One location per well: its smallest (latitude, longitude) among readable pairs."""
    ok = index.where(is_decimal_text("LATITUDE") & is_decimal_text("LONGITUDE"))
    loc = F.min(F.struct(F.trim("LATITUDE").cast("double").alias("lat"),
                         F.trim("LONGITUDE").cast("double").alias("lon")))
    return ok.groupBy("API_NO").agg(loc.alias("p")).select("API_NO", "p.lat", "p.lon")


def well_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well counts on a 0.1-degree latitude-longitude grid."""
    loc = well_locations(build_well_index(spark, data_dir))
    return (loc.groupBy(F.floor(F.col("lat") * 10).cast("int").alias("lat_cell"),
                        F.floor(F.col("lon") * 10).cast("int").alias("lon_cell"))
            .agg(F.countDistinct("API_NO").alias("wells")))


def offset_well_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's three nearest wells by great-circle distance."""
    loc = well_locations(build_well_index(spark, data_dir))
    nn = k_nearest(loc, k=3, id_col="API_NO", lat_col="lat", lon_col="lon")
    return nn.select("API_NO", "rank", F.col("neighbor_id").alias("neighbor_api_no"), "distance_km")


def field_yearly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly oil, gas and water per county and field of North Dakota and Montana.

    Volumes are summed to well and year first, and each well has one place in
    the index, so they count once however many index rows the well has.
    Wells without an index row count under ''.
    """
    volumes = ["oil_bbl", "gas_mcf", "water_bbl"]
    yearly = (load_well_month(spark, data_dir).groupBy("state", "api_no", F.year("month").cast("long").alias("year"))
              .agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in volumes])
              .withColumn("well", F.upper(F.trim("api_no"))))
    place = F.struct(F.trim("COUNTYNAME").alias("county"), F.trim("FIELDNAME").alias("field"))
    places = build_well_index(spark, data_dir).groupBy(F.upper(F.trim("API_NO")).alias("well")).agg(F.max(place).alias("place"))
    county, field = (F.coalesce(f"place.{c}", F.lit("")).alias(c) for c in ("county", "field"))
    return (yearly.join(places, "well", "left").groupBy("state", county, field, "year")
            .agg(*[F.sum(v).alias(v) for v in volumes], F.count(F.lit(1)).alias("wells")))
