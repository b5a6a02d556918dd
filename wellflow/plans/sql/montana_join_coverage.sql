-- Presence of each producing Montana well in the inputs of the four-way history join.
WITH p AS (SELECT * FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)),
lk AS (SELECT DISTINCT Lease_Unit, Rpt_Date FROM mt_lease_production),
per AS (
    SELECT p.API_WELLNO, count(*) AS production_rows, count(lk.Lease_Unit) AS lease_matched_rows
    FROM p LEFT JOIN lk ON p.Lease_Unit = lk.Lease_Unit AND p.rpt_date = lk.Rpt_Date
    GROUP BY p.API_WELLNO
)
SELECT API_WELLNO,
       API_WELLNO IN (SELECT API_WellNo FROM mt_well_data WHERE API_WellNo IS NOT NULL) AS in_well_data,
       API_WELLNO IN (SELECT replace(API_NO, '-', '') FROM mt_well_search WHERE API_NO IS NOT NULL) AS in_search,
       API_WELLNO IN (SELECT replace(API, '-', '') FROM mt_well_surface WHERE API IS NOT NULL) AS in_surface,
       production_rows, lease_matched_rows
FROM per
