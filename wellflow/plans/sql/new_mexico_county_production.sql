-- New Mexico's wells with their yearly county rows.
SELECT w.*, c.* EXCLUDE (API) FROM nm_wells w JOIN nm_county_production c ON w.API = c.API
