-- Alaska's pool production with the well master.
SELECT p.ReportDate, m.*, p.* EXCLUDE (API_WellNo, ReportDate)
FROM ak_well_production p JOIN ak_well_master m ON p.API_WellNo = m.API_WellNo
