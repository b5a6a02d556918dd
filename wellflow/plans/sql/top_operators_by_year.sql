-- The ten largest operators by liquid production in each year.
WITH per AS (
    SELECT CYCLE_YEAR, OPERATOR_NO,
           CAST(sum(coalesce(LEASE_OIL_PROD_VOL, 0) + coalesce(LEASE_COND_PROD_VOL, 0)) AS BIGINT) AS liquid_bbl
    FROM tx_lease_cycle GROUP BY ALL
)
SELECT CYCLE_YEAR, CAST(rank AS INTEGER) AS rank, OPERATOR_NO, liquid_bbl FROM (
    SELECT *, row_number() OVER (PARTITION BY CYCLE_YEAR ORDER BY liquid_bbl DESC, OPERATOR_NO) AS rank FROM per)
WHERE rank <= 10
