-- Per lease-month liquid and gas with the lease's well count.
SELECT c.OIL_GAS_CODE, c.DISTRICT_NO, c.LEASE_NO, c.CYCLE_YEAR_MONTH,
       coalesce(c.LEASE_OIL_PROD_VOL, 0) + coalesce(c.LEASE_COND_PROD_VOL, 0) AS liquid_bbl,
       coalesce(c.LEASE_GAS_PROD_VOL, 0) + coalesce(c.LEASE_CSGD_PROD_VOL, 0) AS gas_mcf,
       coalesce(w.wells, 0) AS wells
FROM tx_lease_cycle c
LEFT JOIN (SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, count(*) AS wells FROM tx_well_completion GROUP BY ALL) w
  USING (OIL_GAS_CODE, DISTRICT_NO, LEASE_NO)
