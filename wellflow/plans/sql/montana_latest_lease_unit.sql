-- Every production row of a Montana well in its latest month.
WITH r AS (
    SELECT API_WELLNO, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month, Lease_Unit
    FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)
)
SELECT API_WELLNO, month, Lease_Unit FROM (
    SELECT *, max(month) OVER (PARTITION BY API_WELLNO) AS last FROM r WHERE month IS NOT NULL)
WHERE month = last
