-- The lease-cycle table as exported text, null as ''.
SELECT coalesce(CAST(OIL_GAS_CODE AS VARCHAR), '') AS OIL_GAS_CODE,
       coalesce(CAST(DISTRICT_NO AS VARCHAR), '') AS DISTRICT_NO,
       coalesce(CAST(LEASE_NO AS VARCHAR), '') AS LEASE_NO,
       coalesce(CAST(CYCLE_YEAR AS VARCHAR), '') AS CYCLE_YEAR,
       coalesce(CAST(CYCLE_MONTH AS VARCHAR), '') AS CYCLE_MONTH,
       coalesce(CAST(CYCLE_YEAR_MONTH AS VARCHAR), '') AS CYCLE_YEAR_MONTH,
       coalesce(CAST(LEASE_NO_DISTRICT_NO AS VARCHAR), '') AS LEASE_NO_DISTRICT_NO,
       coalesce(CAST(OPERATOR_NO AS VARCHAR), '') AS OPERATOR_NO,
       coalesce(CAST(FIELD_NO AS VARCHAR), '') AS FIELD_NO,
       coalesce(CAST(FIELD_TYPE AS VARCHAR), '') AS FIELD_TYPE,
       coalesce(CAST(GAS_WELL_NO AS VARCHAR), '') AS GAS_WELL_NO,
       coalesce(CAST(PROD_REPORT_FILED_FLAG AS VARCHAR), '') AS PROD_REPORT_FILED_FLAG,
       coalesce(CAST(LEASE_OIL_PROD_VOL AS VARCHAR), '') AS LEASE_OIL_PROD_VOL,
       coalesce(CAST(LEASE_OIL_ALLOW AS VARCHAR), '') AS LEASE_OIL_ALLOW,
       coalesce(CAST(LEASE_OIL_ENDING_BAL AS VARCHAR), '') AS LEASE_OIL_ENDING_BAL,
       coalesce(CAST(LEASE_GAS_PROD_VOL AS VARCHAR), '') AS LEASE_GAS_PROD_VOL,
       coalesce(CAST(LEASE_GAS_ALLOW AS VARCHAR), '') AS LEASE_GAS_ALLOW,
       coalesce(CAST(LEASE_GAS_LIFT_INJ_VOL AS VARCHAR), '') AS LEASE_GAS_LIFT_INJ_VOL,
       coalesce(CAST(LEASE_COND_PROD_VOL AS VARCHAR), '') AS LEASE_COND_PROD_VOL,
       coalesce(CAST(LEASE_COND_LIMIT AS VARCHAR), '') AS LEASE_COND_LIMIT,
       coalesce(CAST(LEASE_COND_ENDING_BAL AS VARCHAR), '') AS LEASE_COND_ENDING_BAL,
       coalesce(CAST(LEASE_CSGD_PROD_VOL AS VARCHAR), '') AS LEASE_CSGD_PROD_VOL,
       coalesce(CAST(LEASE_CSGD_LIMIT AS VARCHAR), '') AS LEASE_CSGD_LIMIT,
       coalesce(CAST(LEASE_CSGD_GAS_LIFT AS VARCHAR), '') AS LEASE_CSGD_GAS_LIFT,
       coalesce(CAST(LEASE_OIL_TOT_DISP AS VARCHAR), '') AS LEASE_OIL_TOT_DISP,
       coalesce(CAST(LEASE_GAS_TOT_DISP AS VARCHAR), '') AS LEASE_GAS_TOT_DISP,
       coalesce(CAST(LEASE_COND_TOT_DISP AS VARCHAR), '') AS LEASE_COND_TOT_DISP,
       coalesce(CAST(LEASE_CSGD_TOT_DISP AS VARCHAR), '') AS LEASE_CSGD_TOT_DISP,
       coalesce(CAST(DISTRICT_NAME AS VARCHAR), '') AS DISTRICT_NAME,
       coalesce(CAST(LEASE_NAME AS VARCHAR), '') AS LEASE_NAME,
       coalesce(CAST(OPERATOR_NAME AS VARCHAR), '') AS OPERATOR_NAME,
       coalesce(CAST(FIELD_NAME AS VARCHAR), '') AS FIELD_NAME
FROM tx_lease_cycle
