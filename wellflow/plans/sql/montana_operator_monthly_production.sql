-- Montana oil, gas, water and reporting wells per operator number and month (latest versions).
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY API_WELLNO, ST_FMTN_CD, month ORDER BY dt_mod DESC NULLS LAST, AMND_RPT DESC NULLS LAST, BBLS_OIL_COND DESC NULLS LAST, MCF_GAS DESC NULLS LAST, BBLS_WTR DESC NULLS LAST, DAYS_PROD DESC NULLS LAST, rpt_date DESC NULLS LAST, Name_ DESC NULLS LAST, Lease_Unit DESC NULLS LAST, OPNO DESC NULLS LAST, CoName DESC NULLS LAST, STATUS DESC NULLS LAST) AS rn FROM (SELECT *, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)) WHERE month IS NOT NULL) WHERE rn = 1)
SELECT OPNO, month, CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(BBLS_OIL_COND), '[0-9]+') THEN TRY_CAST(trim(BBLS_OIL_COND) AS BIGINT) END), 0) AS BIGINT) AS oil_bbl,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(MCF_GAS), '[0-9]+') THEN TRY_CAST(trim(MCF_GAS) AS BIGINT) END), 0) AS BIGINT) AS gas_mcf,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(BBLS_WTR), '[0-9]+') THEN TRY_CAST(trim(BBLS_WTR) AS BIGINT) END), 0) AS BIGINT) AS water_bbl,
       count(DISTINCT API_WELLNO) AS wells
FROM kept WHERE OPNO IS NOT NULL GROUP BY OPNO, month
