-- Each operator's yearly liquid and gas and its share of the state total.
WITH per AS (
    SELECT OPERATOR_NO, CYCLE_YEAR,
           CAST(sum(coalesce(LEASE_OIL_PROD_VOL, 0) + coalesce(LEASE_COND_PROD_VOL, 0)) AS BIGINT) AS liquid_bbl,
           CAST(sum(coalesce(LEASE_GAS_PROD_VOL, 0) + coalesce(LEASE_CSGD_PROD_VOL, 0)) AS BIGINT) AS gas_mcf,
           count(DISTINCT (OIL_GAS_CODE, DISTRICT_NO, LEASE_NO)) AS leases
    FROM tx_lease_cycle GROUP BY OPERATOR_NO, CYCLE_YEAR
)
SELECT OPERATOR_NO, CYCLE_YEAR, liquid_bbl, gas_mcf,
       liquid_bbl / nullif(sum(liquid_bbl) OVER (PARTITION BY CYCLE_YEAR), 0) AS liquid_share,
       gas_mcf / nullif(sum(gas_mcf) OVER (PARTITION BY CYCLE_YEAR), 0) AS gas_share,
       leases
FROM per
