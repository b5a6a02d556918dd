-- Consecutive reporting periods of each lease under one operator number.
WITH o AS (
    SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, CYCLE_YEAR_MONTH, OPERATOR_NO,
           row_number() OVER (PARTITION BY OIL_GAS_CODE, DISTRICT_NO, LEASE_NO ORDER BY CYCLE_YEAR_MONTH)
         - row_number() OVER (PARTITION BY OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, OPERATOR_NO ORDER BY CYCLE_YEAR_MONTH) AS grp
    FROM tx_lease_cycle
)
SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, OPERATOR_NO, min(CYCLE_YEAR_MONTH) AS first_cycle,
       max(CYCLE_YEAR_MONTH) AS last_cycle, count(*) AS months
FROM o GROUP BY OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, OPERATOR_NO, grp
