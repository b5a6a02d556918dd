"""Jobs over all states that report monthly production by well.

North Dakota and Montana come from the clean well-month table. Alaska,
California and New Mexico keep their own layouts; here each becomes one row
per well and month with the same columns. The states' well lists become one
index in the same way. Texas reports by lease and joins them where volumes are
summed by operator.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellflow.functions import date_from_ymd, digits_long, month_from_mdy, normalize_api, normalize_name
from wellflow.plans.production import load_well_month
from wellflow.tables import read_table

MONTHS = range(1, 13)
#: Years that New Mexico's well list has totals for.
LISTED_YEARS = (2013, 2014, 2015)
#: Each state's well list: its table and the columns of the well's number, operator, name, status, latitude and longitude.
WELL_LISTS = {
    "ND": ("nd_well_index", "API_No", "CurrentOperator", "CurrentWellName", "WellStatus", "Latitude", "Longitude"),
    "MT": ("mt_well_data", "API_WellNo", "CoName", "Well_Nm", "Wl_Status", None, None),
    "AK": ("ak_well_master", "API_WellNo", "OpNo", "WellName", "CurrentStatus", "Wh_Lat", "Wh_Long"),
    "NM": ("nm_wells", "API", "OPERATOR", "WELL_NAME", "COMPL_STATUS", "LATITUDE", "LONGITUDE"),
    "CA": ("ca_gas_wells", "APINumber", "OperatorName", "LeaseName", "WellStatus", None, None),
}
STATE_MONTH_COLUMNS = ["state", "api_no", "month", "oil_bbl", "gas_mcf", "water_bbl", "days_produced"]


def monthly_by_well(rows: DataFrame, state: str) -> DataFrame:
    """Sums ``oil``, ``gas`` and ``water`` text per ``api`` and ``month``; of ``days`` the greatest counts.

    Rows without an API number or month are left out.
    """
    api = normalize_api(F.trim("api"))
    return (rows.select(F.lit(state).alias("state"), api.alias("api_no"), "month",
                        *[digits_long(c).alias(c) for c in ("oil", "gas", "water", "days")])
            .where((F.col("api_no") != "") & F.col("month").isNotNull())
            .groupBy("state", "api_no", "month")
            .agg(F.sum("oil").alias("oil_bbl"), F.sum("gas").alias("gas_mcf"), F.sum("water").alias("water_bbl"),
                 F.max("days").alias("days_produced")))


def alaska_months(production: DataFrame) -> DataFrame:
    """Alaska's pool production as well-months."""
    return monthly_by_well(production.distinct().select(
        F.col("API_WellNo").alias("api"), month_from_mdy("ReportDate").alias("month"), F.col("ProdOil").alias("oil"),
        F.col("ProdGas").alias("gas"), F.col("ProdWater").alias("water"), F.col("ProdDays").alias("days")), "AK")


def california_months(wells: DataFrame, production: DataFrame) -> DataFrame:
    """California's gas well production as well-months; production without a listed well is left out."""
    listed = wells.select("PWT__ID", F.col("APINumber").alias("api")).distinct()
    return monthly_by_well(production.distinct().join(listed, "PWT__ID").select(
        "api", F.trunc(date_from_ymd("ProductionDate"), "month").alias("month"), F.col("OilorCondensateProduced").alias("oil"),
        F.col("GasProduced_MCF").alias("gas"), F.col("WaterProduced_BBL").alias("water"), F.col("DaysProducing").alias("days")), "CA")


def new_mexico_months(county: DataFrame) -> DataFrame:
    """New Mexico's county rows, one a year with twelve columns per measure, as well-months.

    A month in which nothing at all is filled in does not exist.
    """
    measures = {"oil": "Oil", "gas": "Gas", "water": "Water", "days": "Days"}
    year = F.when(F.trim("Year").rlike("^[0-9]{4}$"), F.trim("Year"))
    months = F.array(*[F.struct(F.try_to_date(F.concat(year, F.lit(f"-{m:02d}-01")), "yyyy-MM-dd").alias("month"),
                                *[F.col(f"{c}{m}").alias(name) for name, c in measures.items()]) for m in MONTHS])
    filled = F.trim(F.concat_ws("", *measures)) != ""
    return monthly_by_well(county.distinct().select(F.col("API").alias("api"), F.explode(months).alias("m"))
                           .select("api", "m.*").where(filled), "NM")


def five_state_well_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly oil, gas and water of every well in the five states that report by well."""
    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    states = [load_well_month(spark, data_dir), alaska_months(table("ak_well_production")),
              california_months(table("ca_gas_wells"), table("ca_gas_production")), new_mexico_months(table("nm_county_production"))]
    return reduce(DataFrame.unionByName, states).select(*STATE_MONTH_COLUMNS)


def _year_sum(measure: str) -> Column:
    """A county row's twelve months of a measure in one number; null if none is a number."""
    months = F.array_compact(F.array(*[digits_long(f"{measure}{m}") for m in MONTHS]))
    return F.when(F.size(months) > 0, F.aggregate(months, F.lit(0).cast("long"), lambda a, b: a + b))


def reconcile_new_mexico(wells: DataFrame, county: DataFrame) -> DataFrame:
    """Yearly totals of the well list beside the sums of the county files, per well and year found in either."""
    measures = {"oil_bbl": ("oil_prod", "Oil"), "gas_mcf": ("gas_prod", "Gas"), "water_bbl": ("water_prod", "Water")}
    years = F.array(*[F.struct(F.lit(str(y)).alias("Year"), *[digits_long(f"{c}_{y}").alias(f"well_{name}") for name, (c, _) in measures.items()])
                      for y in LISTED_YEARS])
    listed = wells.select("API", F.explode(years).alias("y")).select("API", "y.*")
    reported = (county.where(F.col("Year").isin(*map(str, LISTED_YEARS))).distinct().groupBy("API", "Year")
                .agg(*[F.sum(_year_sum(c)).alias(f"county_{name}") for name, (_, c) in measures.items()]))
    return listed.join(reported, ["API", "Year"], "full").select(
        "API", F.col("Year").cast("int").alias("year"), "well_oil_bbl", "county_oil_bbl",
        (F.col("well_oil_bbl") - F.col("county_oil_bbl")).alias("oil_diff_bbl"),
        "well_gas_mcf", "county_gas_mcf", "well_water_bbl", "county_water_bbl")


def new_mexico_yearly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks New Mexico's yearly well totals against the monthly volumes in its county files."""
    return reconcile_new_mexico(read_table(spark, data_dir, "nm_wells"), read_table(spark, data_dir, "nm_county_production"))


def listed_wells(rows: DataFrame, state: str, api: str, operator: str | None = None, name: str | None = None,
                 status: str | None = None, latitude: str | None = None, longitude: str | None = None) -> DataFrame:
    """A state's rows in the layout of the joint index; fields that the state lacks are null.

    ``listed`` is false for rows that hold coordinates only.
    """
    def text(c: str | None) -> Column:
        return F.nullif(F.trim(normalize_name(c)), F.lit("")) if c else F.lit(None).cast("string")

    def degrees(c: str | None) -> Column:
        value = F.trim(c) if c else F.lit(None).cast("string")
        return F.when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), value.cast("double"))

    place = F.struct(degrees(latitude).alias("latitude"), degrees(longitude).alias("longitude"))
    return rows.select(
        F.lit(state).alias("state"), normalize_api(F.trim(api)).alias("api_no"), F.lit(operator is not None).alias("listed"),
        text(operator).alias("operator"), text(name).alias("well_name"), text(status).alias("status"),
        F.when(place["latitude"].isNotNull() & place["longitude"].isNotNull(), place).alias("place")).where(F.col("api_no") != "")


def five_state_well_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed well of the five states that report by well: operator, name, status and coordinates.

    Where rows share a well, each text is the greatest of theirs, and the
    coordinates are the pair with the greatest latitude, then longitude.
    Montana's coordinates come from its surface listing: its rows are stacked
    on the wells and meet them in the one aggregate.
    """
    parts = [listed_wells(read_table(spark, data_dir, table), state, *columns) for state, (table, *columns) in WELL_LISTS.items()]
    surface = listed_wells(read_table(spark, data_dir, "mt_well_surface"), "MT", "API", latitude="Wh_Lat", longitude="Wh_Long")
    return (reduce(DataFrame.unionByName, [*parts, surface]).groupBy("state", "api_no")
            .agg(F.max("listed").alias("listed"), *[F.max(c).alias(c) for c in ("operator", "well_name", "status", "place")])
            .where("listed").select("state", "api_no", "operator", "well_name", "status", "place.latitude", "place.longitude"))


def six_state_operator_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly oil and gas of every operator over all six states, and the number of states it reports in.

    A well's volumes go to the operator that the well index names now. Texas
    leases name their operator in each report. Production without a named
    operator counts under ''. Volumes are summed to well and year before they
    meet the index.
    """
    def total(*columns: str) -> Column:
        return reduce(add, [F.coalesce(F.sum(c), F.lit(0)) for c in columns]).cast("long")

    api = normalize_api("api_no").alias("api_no")
    wells = (five_state_well_production(spark, data_dir).groupBy("state", api, F.year("month").cast("long").alias("year"))
             .agg(total("oil_bbl").alias("oil_bbl"), total("gas_mcf").alias("gas_mcf"))
             .join(five_state_well_index(spark, data_dir).select("state", "api_no", "operator"), ["state", "api_no"], "left")
             .select("state", "operator", "year", "oil_bbl", "gas_mcf"))
    name = F.trim(normalize_name("OPERATOR_NAME")).alias("operator")
    leases = (read_table(spark, data_dir, "tx_lease_cycle").groupBy(F.lit("TX").alias("state"), name, F.col("CYCLE_YEAR").cast("long").alias("year"))
              .agg(total("LEASE_OIL_PROD_VOL", "LEASE_COND_PROD_VOL").alias("oil_bbl"),
                   total("LEASE_GAS_PROD_VOL", "LEASE_CSGD_PROD_VOL").alias("gas_mcf")))
    by_state = (wells.unionByName(leases).groupBy(F.coalesce("operator", F.lit("")).alias("operator"), "year", "state")
                .agg(F.sum("oil_bbl").alias("oil_bbl"), F.sum("gas_mcf").alias("gas_mcf")))
    return by_state.groupBy("operator", "year").agg(
        F.sum("oil_bbl").alias("oil_bbl"), F.sum("gas_mcf").alias("gas_mcf"), F.count(F.lit(1)).alias("states"))
