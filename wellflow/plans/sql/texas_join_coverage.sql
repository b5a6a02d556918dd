-- Lease keys on either side of the name-based lease join, with mismatches.
WITH keys AS (
    SELECT DISTINCT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO FROM tx_lease_cycle
    UNION SELECT DISTINCT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO FROM tx_well_completion
), shared AS (
    SELECT LEASE_NO, count(DISTINCT DISTRICT_NO) > 1 AS shared_lease_no
    FROM (SELECT LEASE_NO, DISTRICT_NO FROM tx_lease_cycle UNION ALL SELECT LEASE_NO, DISTRICT_NO FROM tx_well_completion)
    GROUP BY LEASE_NO
)
SELECT k.OIL_GAS_CODE, k.DISTRICT_NO, k.LEASE_NO,
       (SELECT count(*) FROM tx_lease_cycle c WHERE c.OIL_GAS_CODE = k.OIL_GAS_CODE AND c.DISTRICT_NO = k.DISTRICT_NO AND c.LEASE_NO = k.LEASE_NO) AS cycle_rows,
       (SELECT count(*) FROM tx_well_completion w WHERE w.OIL_GAS_CODE = k.OIL_GAS_CODE AND w.DISTRICT_NO = k.DISTRICT_NO AND w.LEASE_NO = k.LEASE_NO) AS completion_rows,
       CASE WHEN NOT EXISTS (SELECT 1 FROM tx_lease_cycle c WHERE c.OIL_GAS_CODE = k.OIL_GAS_CODE AND c.DISTRICT_NO = k.DISTRICT_NO AND c.LEASE_NO = k.LEASE_NO) THEN 0
            ELSE (SELECT count(*) FROM tx_well_completion w
                  WHERE w.OIL_GAS_CODE = k.OIL_GAS_CODE AND w.DISTRICT_NO = k.DISTRICT_NO AND w.LEASE_NO = k.LEASE_NO
                    AND w.DISTRICT_NAME NOT IN (SELECT c.DISTRICT_NAME FROM tx_lease_cycle c
                        WHERE c.OIL_GAS_CODE = k.OIL_GAS_CODE AND c.DISTRICT_NO = k.DISTRICT_NO AND c.LEASE_NO = k.LEASE_NO)) END
         AS name_mismatch_wells,
       coalesce(s.shared_lease_no, false) AS shared_lease_no
FROM keys k LEFT JOIN shared s USING (LEASE_NO)
