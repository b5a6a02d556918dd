-- Shut-in wells per lease and the lease's liquid after its first shut-in.
WITH comp AS (
    SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, count(*) AS wells, count(WELLBORE_SHUTIN_DT) AS shut_in_wells,
           CAST(min(WELLBORE_SHUTIN_DT) AS DATE) AS first_shut_in
    FROM tx_well_completion GROUP BY ALL
)
SELECT c.OIL_GAS_CODE, c.DISTRICT_NO, c.LEASE_NO, c.wells, c.shut_in_wells, c.first_shut_in,
       CASE WHEN c.first_shut_in IS NULL THEN NULL ELSE CAST(coalesce((
           SELECT sum(coalesce(l.LEASE_OIL_PROD_VOL, 0) + coalesce(l.LEASE_COND_PROD_VOL, 0))
           FROM tx_lease_cycle l
           WHERE l.OIL_GAS_CODE = c.OIL_GAS_CODE AND l.DISTRICT_NO = c.DISTRICT_NO AND l.LEASE_NO = c.LEASE_NO
             AND l.CYCLE_YEAR_MONTH >= year(c.first_shut_in) * 100 + month(c.first_shut_in)), 0) AS BIGINT) END
         AS liquid_after_bbl
FROM comp c
