-- Montana well production with one row per well, formation and month: the latest version.
WITH mt AS (
    SELECT date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month, *
    FROM mt_well_production
    WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)
)
SELECT month, rpt_date, API_WELLNO, ST_FMTN_CD, Name_, Lease_Unit, OPNO, CoName, BBLS_OIL_COND, MCF_GAS,
       BBLS_WTR, DAYS_PROD, AMND_RPT, STATUS, dt_mod
FROM (SELECT *, row_number() OVER (
          PARTITION BY API_WELLNO, ST_FMTN_CD, month
          ORDER BY dt_mod DESC NULLS LAST, AMND_RPT DESC NULLS LAST, BBLS_OIL_COND DESC NULLS LAST,
                   MCF_GAS DESC NULLS LAST, BBLS_WTR DESC NULLS LAST, DAYS_PROD DESC NULLS LAST,
                   rpt_date DESC NULLS LAST, Name_ DESC NULLS LAST, Lease_Unit DESC NULLS LAST,
                   OPNO DESC NULLS LAST, CoName DESC NULLS LAST, STATUS DESC NULLS LAST) AS rn
      FROM mt WHERE month IS NOT NULL)
WHERE rn = 1
