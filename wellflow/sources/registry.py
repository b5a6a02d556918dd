"""Where each state's raw files live and how they are laid out.

Paths are relative to a root folder of state extracts. Files with a header
take their column names from it; headerless files are named by position;
``rename`` files skip their header and take the listed names instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wellflow.functions import normalize_api
from wellflow.sources.files import scan_csv, scan_glob, scan_headerless, scan_renamed

# Raw files of each state: warehouse table, relative path (glob), delimiter,
# header mode and, for positional files, the column names.
CALIFORNIA_WELLS = [
    "DistrictNumber", "FieldCode", "AreaCode", "APINumber", "WellStatus", "Section", "Subsection", "Township",
    "Range", "BaseMeridian", "OperatorCode", "LeaseName", "WellNumber", "FieldName", "AreaName",
    "OperatorName", "OperatorStatus", "OperatorReportingMethod", "CountyName", "PoolCode", "WellTypeCode",
    "PoolWellTypeStatus", "SystemEntryDate", "PoolName", "PWT__ID"]
CALIFORNIA_PRODUCTION = [
    "ProductionDate", "ProductionStatus", "CasingPressure", "TubingPressure", "BTUofGasProduced",
    "MethodOfOperation", "APIGravityOfOil", "WaterDisposition", "OilorCondensateProduced", "DaysProducing",
    "GasProduced_MCF", "WaterProduced_BBL", "MissingDataCode", "PWT__ID"]
ND_PRODUCTION = ["File_No", "API_No", "Pool", "Date", "BBLS_Oil", "BBLS_Water", "MCF_Gas", "Days_Produced",
                 "Oil_Sold", "MCF_Sold", "MCF_Flared"]


@dataclass(frozen=True)
class StateFile:
    table: str
    path: str
    sep: str = ","
    header: str = "names"          # "names", "none" (positional) or "rename"
    columns: tuple[str, ...] = ()
    undash: str | None = None      # a column whose API numbers lose their dashes


STATE_FILES = (
    StateFile("texas_lease_cycle", "Texas/PDQ_OWNR.og_lease_cycle.csv"),
    StateFile("texas_well_completion", "Texas/PDQ_OWNR.og_well_completion.csv"),
    StateFile("montana_lease_prod", "Montana/histLeaseProd.tab", sep="\t"),
    StateFile("montana_prod_well", "Montana/histprodwell.tab", sep="\t"),
    StateFile("montana_well_data", "Montana/histWellData.tab", sep="\t"),
    StateFile("montana_search_well", "Montana/Search_Wells.csv", undash="API_NO"),
    StateFile("california_gas_wells", "California/*GasWells.csv", header="none", columns=tuple(CALIFORNIA_WELLS)),
    StateFile("california_production", "California/*GasWellProduction.csv", header="none",
              columns=tuple(CALIFORNIA_PRODUCTION)),
    StateFile("alaska_master", "Alaska/tblWellMaster.txt"),
    StateFile("alaska_production", "Alaska/tblWellPoolProduction.txt"),
    StateFile("new_mexico_all", "New_Mexico/AllWells.txt"),
    StateFile("new_mexico_county", "New_Mexico/*.csv", header="same"),
    StateFile("north_dakota_log_tops", "North_Dakota/LogTops.txt", sep="\t"),
    StateFile("north_dakota_well_index", "North_Dakota/WellIndex.txt", sep="\t"),
    StateFile("north_dakota_production", "North_Dakota/production/State*.txt", sep="\t", header="rename",
              columns=tuple(ND_PRODUCTION)),
)


def _exists(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


def read_state_file(spark: SparkSession, root: str, spec: StateFile) -> DataFrame:
    """One registered state file read with its layout rules."""
    path = f"{root.rstrip('/')}/{spec.path}"
    if spec.header == "none":
        df = scan_headerless(spark, path, spec.columns, sep=spec.sep)
    elif spec.header == "rename":
        df = scan_renamed(spark, path, spec.columns, sep=spec.sep)
    elif spec.header == "same":  # several files that must list their columns alike
        df = scan_glob(spark, path)
    else:
        df = scan_csv(spark, path, sep=spec.sep)
    if spec.undash:
        df = df.withColumn(spec.undash, normalize_api(spec.undash))
    return df


def present_state_files(spark: SparkSession, root: str, specs=STATE_FILES) -> list[tuple[str, DataFrame]]:
    """(table, DataFrame) for every registered file found under ``root``."""
    return [(s.table, read_state_file(spark, root, s)) for s in specs
            if _exists(spark, f"{root.rstrip('/')}/{s.path}")]
