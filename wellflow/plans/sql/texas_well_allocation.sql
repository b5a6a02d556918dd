-- Lease production split evenly among the wells open in the month.
WITH months AS (
    SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, strptime(CAST(CYCLE_YEAR_MONTH AS VARCHAR), '%Y%m')::DATE AS month,
           coalesce(LEASE_OIL_PROD_VOL, 0) + coalesce(LEASE_COND_PROD_VOL, 0) AS liquid,
           coalesce(LEASE_GAS_PROD_VOL, 0) + coalesce(LEASE_CSGD_PROD_VOL, 0) AS gas
    FROM tx_lease_cycle
), pairs AS (
    SELECT m.*, w.WELL_NO, w.LEASE_NO IS NOT NULL AS has_well, w.WELLBORE_SHUTIN_DT IS NULL OR w.WELLBORE_SHUTIN_DT >= m.month AS is_open
    FROM months m LEFT JOIN tx_well_completion w
      ON m.OIL_GAS_CODE = w.OIL_GAS_CODE AND m.DISTRICT_NO = w.DISTRICT_NO AND m.LEASE_NO = w.LEASE_NO
), counts AS (
    SELECT *, count(*) FILTER (has_well AND is_open) OVER k AS n_open, count(*) FILTER (has_well) OVER k AS n_all
    FROM pairs WINDOW k AS (PARTITION BY OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, month)
)
SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, WELL_NO, month, CASE WHEN n_open > 0 THEN n_open ELSE n_all END AS wells,
       liquid / greatest(1, CASE WHEN n_open > 0 THEN n_open ELSE n_all END) AS liquid_bbl,
       gas / greatest(1, CASE WHEN n_open > 0 THEN n_open ELSE n_all END) AS gas_mcf
FROM counts WHERE is_open OR n_open = 0
