-- Lease-months joined to every completed well with the same lease number and district name.
SELECT c.*, w.WELL_NO, w.API_COUNTY_CODE, w.API_UNIQUE_NO, w.ONSHORE_ASSC_CNTY, w.COUNTY_NAME,
       w.OIL_WELL_UNIT_NO, w.WELL_ROOT_NO, w.WELLBORE_SHUTIN_DT, w.WELL_SHUTIN_DT, w.WELL_14B2_STATUS_CODE,
       w.WELL_SUBJECT_14B2_FLAG, w.WELLBORE_LOCATION_CODE
FROM tx_lease_cycle c JOIN tx_well_completion w ON c.LEASE_NO = w.LEASE_NO AND c.DISTRICT_NAME = w.DISTRICT_NAME
