-- Montana well volumes that amended reports changed.
WITH mt AS (
    SELECT *, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month
    FROM mt_well_production WHERE coalesce(API_WELLNO, '') <> ''
), ranked AS (
    SELECT *, coalesce(AMND_RPT = 'N', false) AS original, row_number() OVER (newest) AS rn,
           row_number() OVER (PARTITION BY API_WELLNO, ST_FMTN_CD, month, coalesce(AMND_RPT = 'N', false)
               ORDER BY dt_mod DESC NULLS LAST, AMND_RPT DESC NULLS LAST, BBLS_OIL_COND DESC NULLS LAST,
                        MCF_GAS DESC NULLS LAST, BBLS_WTR DESC NULLS LAST, DAYS_PROD DESC NULLS LAST) AS own_rn
    FROM mt WHERE month IS NOT NULL
    WINDOW newest AS (PARTITION BY API_WELLNO, ST_FMTN_CD, month
        ORDER BY dt_mod DESC NULLS LAST, AMND_RPT DESC NULLS LAST, BBLS_OIL_COND DESC NULLS LAST,
                 MCF_GAS DESC NULLS LAST, BBLS_WTR DESC NULLS LAST, DAYS_PROD DESC NULLS LAST)
)
SELECT * FROM (
    SELECT f.API_WELLNO, f.ST_FMTN_CD, f.month,
           CASE WHEN regexp_full_match(trim(o.BBLS_OIL_COND), '[0-9]+') THEN TRY_CAST(trim(o.BBLS_OIL_COND) AS BIGINT) END AS original_oil_bbl,
           CASE WHEN regexp_full_match(trim(f.BBLS_OIL_COND), '[0-9]+') THEN TRY_CAST(trim(f.BBLS_OIL_COND) AS BIGINT) END AS final_oil_bbl,
           CASE WHEN regexp_full_match(trim(o.MCF_GAS), '[0-9]+') THEN TRY_CAST(trim(o.MCF_GAS) AS BIGINT) END AS original_gas_mcf,
           CASE WHEN regexp_full_match(trim(f.MCF_GAS), '[0-9]+') THEN TRY_CAST(trim(f.MCF_GAS) AS BIGINT) END AS final_gas_mcf,
           CASE WHEN regexp_full_match(trim(o.BBLS_WTR), '[0-9]+') THEN TRY_CAST(trim(o.BBLS_WTR) AS BIGINT) END AS original_water_bbl,
           CASE WHEN regexp_full_match(trim(f.BBLS_WTR), '[0-9]+') THEN TRY_CAST(trim(f.BBLS_WTR) AS BIGINT) END AS final_water_bbl,
           f.dt_mod
    FROM ranked f JOIN ranked o
      ON f.API_WELLNO = o.API_WELLNO AND f.ST_FMTN_CD IS NOT DISTINCT FROM o.ST_FMTN_CD AND f.month = o.month
    WHERE f.rn = 1 AND o.original AND o.own_rn = 1)
WHERE original_oil_bbl IS DISTINCT FROM final_oil_bbl OR original_gas_mcf IS DISTINCT FROM final_gas_mcf
   OR original_water_bbl IS DISTINCT FROM final_water_bbl
