"""Writing small invented raw tables to a folder, in the layout the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wellflow.tables import table_path

ND_PRODUCTION = ["File_No", "API_No", "Pool", "Date", "BBLS_Oil", "BBLS_Water", "MCF_Gas", "Days_Produced",
                 "Oil_Sold", "MCF_Sold", "MCF_Flared"]
ND_INDEX = ["API_No", "File_No", "CurrentOperator", "CurrentWellName", "LeaseName", "LeaseNumber",
            "OriginalOperator", "OriginalWellName", "SpudDate", "TD", "CountyName", "Township", "Range", "Section",
            "QQ", "Footages", "FieldName", "ProducedPools", "OilWaterGasCums", "IPTDateOilWaterGas", "Slant",
            "Latitude", "Longitude", "WellType", "WellStatus", "CTB", "WellStatusDate"]
MT_PRODUCTION = ["rpt_date", "API_WELLNO", "ST_FMTN_CD", "Name_", "Lease_Unit", "OPNO", "CoName", "BBLS_OIL_COND",
                 "MCF_GAS", "BBLS_WTR", "DAYS_PROD", "AMND_RPT", "STATUS", "dt_mod"]
MT_WELL_DATA = ["API_WellNo", "OpNo", "CoName", "Well_Nm", "Well_Typ", "Type", "Wl_Status", "Wh_Sec", "Wh_Twpn",
                "Wh_Twpd", "Wh_RngN", "Wh_RngD", "Wh_Qtr", "Wh_FtNS", "Wh_Ns", "Wh_FtEW", "Wh_EW", "Wh_Cnty", "Slant",
                "Reg_Field_No", "Reg_Field", "Stat_Field_No", "Stat_Field", "Dt_APD", "Dt_Cmp", "Elev_KB", "DTD"]
MT_SEARCH = ["API_NO", "Well_Nm", "CoName", "Well_Typ", "Wl_Status", "County", "Field", "Dt_Spud", "Wh_TR",
             "Elev_Gr", "Elev_DF", "PB_MD", "NextInspection", "Cnty", "OrigTyp"]
MT_SURFACE = ["API", "Wh_Long", "Wh_Lat"]
MT_LEASE = ["Lease_Unit", "Rpt_Date", "Dt_Receive", "Del_Rpt", "StartIvn_OilCd", "Oil_Prod", "Gas_Prod", "Wtr_Prod",
            "Oil_Sold", "Gas_Sold", "OilSpill", "WtrSpill", "FlarVnt_Gas", "UseOil", "UseGas", "OilInj", "GasInj",
            "WtrInj", "WtrTo_Pit", "Other_Oil", "Other_Gas", "Other_Wtr", "Dt_Amend", "Lease_Update",
            "No_ProdWells", "No_SIWells"]


def by_position(columns, values: dict) -> tuple:
    """A row with ``values`` (position -> text) and nulls elsewhere."""
    return tuple(values.get(i) for i in range(len(columns)))


def write_text_table(spark: SparkSession, folder: str, name: str, columns, rows) -> None:
    schema = ", ".join(f"`{c}` string" for c in columns)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
