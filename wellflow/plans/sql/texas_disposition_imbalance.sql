-- Lease-months whose production and total disposition disagree for some product.
WITH d AS (
    SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, CYCLE_YEAR_MONTH,
           LEASE_OIL_PROD_VOL - LEASE_OIL_TOT_DISP AS oil_diff,
           LEASE_GAS_PROD_VOL - LEASE_GAS_TOT_DISP AS gas_diff,
           LEASE_COND_PROD_VOL - LEASE_COND_TOT_DISP AS cond_diff,
           LEASE_CSGD_PROD_VOL - LEASE_CSGD_TOT_DISP AS csgd_diff
    FROM tx_lease_cycle
)
SELECT * FROM d
WHERE coalesce(oil_diff <> 0, false) OR coalesce(gas_diff <> 0, false)
   OR coalesce(cond_diff <> 0, false) OR coalesce(csgd_diff <> 0, false)
