-- Consecutive periods during which each Montana well reported under one lease unit.
WITH pairs AS (
    SELECT DISTINCT API_WELLNO, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month, Lease_Unit
    FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)
), o AS (
    SELECT *, CASE WHEN lag(Lease_Unit) OVER w IS NOT DISTINCT FROM Lease_Unit AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS s
    FROM pairs WHERE month IS NOT NULL
    WINDOW w AS (PARTITION BY API_WELLNO ORDER BY month, Lease_Unit)
), g AS (
    SELECT *, sum(s) OVER (PARTITION BY API_WELLNO ORDER BY month, Lease_Unit ROWS UNBOUNDED PRECEDING) AS run FROM o
)
SELECT API_WELLNO, any_value(Lease_Unit) AS Lease_Unit, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS months
FROM g GROUP BY API_WELLNO, run
