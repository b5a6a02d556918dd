-- Lease-months that produced more than their allowable.
WITH v AS (
    SELECT OIL_GAS_CODE, DISTRICT_NO, LEASE_NO, CYCLE_YEAR_MONTH, OPERATOR_NO,
           CASE OIL_GAS_CODE WHEN 'O' THEN LEASE_OIL_PROD_VOL WHEN 'G' THEN LEASE_GAS_PROD_VOL END AS produced,
           CASE OIL_GAS_CODE WHEN 'O' THEN LEASE_OIL_ALLOW WHEN 'G' THEN LEASE_GAS_ALLOW END AS allowable
    FROM tx_lease_cycle
)
SELECT *, produced - allowable AS excess FROM v WHERE produced > allowable
