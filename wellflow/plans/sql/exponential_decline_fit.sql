-- Exponential decline fitted to each well's monthly oil.
WITH wm AS (
    WITH nd AS (
        SELECT DISTINCT * FROM nd_production
    ), nd_ok AS (
        SELECT trim(API_No) AS api_no,
               try_strptime(regexp_extract(Date, '^([0-9]{1,2})-([0-9]{4})', 0), '%m-%Y')::DATE AS month,
               CASE WHEN regexp_full_match(trim(BBLS_Oil), '[0-9]+') THEN TRY_CAST(trim(BBLS_Oil) AS BIGINT) END AS oil,
               CASE WHEN regexp_full_match(trim(MCF_Gas), '[0-9]+') THEN TRY_CAST(trim(MCF_Gas) AS BIGINT) END AS gas,
               CASE WHEN regexp_full_match(trim(BBLS_Water), '[0-9]+') THEN TRY_CAST(trim(BBLS_Water) AS BIGINT) END AS water,
               CASE WHEN regexp_full_match(trim(Days_Produced), '[0-9]+') THEN TRY_CAST(trim(Days_Produced) AS BIGINT) END AS days
        FROM nd
        WHERE NOT coalesce(length(trim(API_No)) = 0, true)
    ), mt AS (
        SELECT *, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'))::DATE AS month
        FROM mt_well_production
        WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true)
    ), mt_latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (
                PARTITION BY API_WELLNO, ST_FMTN_CD, month
                ORDER BY dt_mod DESC NULLS LAST, AMND_RPT DESC NULLS LAST, BBLS_OIL_COND DESC NULLS LAST,
                         MCF_GAS DESC NULLS LAST, BBLS_WTR DESC NULLS LAST, DAYS_PROD DESC NULLS LAST) AS rn
            FROM mt WHERE month IS NOT NULL)
        WHERE rn = 1
    ), mt_ok AS (
        SELECT trim(API_WELLNO) AS api_no, month,
               CASE WHEN regexp_full_match(trim(BBLS_OIL_COND), '[0-9]+') THEN TRY_CAST(trim(BBLS_OIL_COND) AS BIGINT) END AS oil,
               CASE WHEN regexp_full_match(trim(MCF_GAS), '[0-9]+') THEN TRY_CAST(trim(MCF_GAS) AS BIGINT) END AS gas,
               CASE WHEN regexp_full_match(trim(BBLS_WTR), '[0-9]+') THEN TRY_CAST(trim(BBLS_WTR) AS BIGINT) END AS water,
               CASE WHEN regexp_full_match(trim(DAYS_PROD), '[0-9]+') THEN TRY_CAST(trim(DAYS_PROD) AS BIGINT) END AS days
        FROM mt_latest
    )
    SELECT api_no, month, 'ND' AS state, CAST(sum(oil) AS BIGINT) AS oil_bbl, CAST(sum(gas) AS BIGINT) AS gas_mcf,
           CAST(sum(water) AS BIGINT) AS water_bbl, max(days) AS days_produced
    FROM nd_ok WHERE month IS NOT NULL GROUP BY api_no, month
    UNION ALL
    SELECT api_no, month, 'MT' AS state, CAST(sum(oil) AS BIGINT), CAST(sum(gas) AS BIGINT),
           CAST(sum(water) AS BIGINT), max(days)
    FROM mt_ok GROUP BY api_no, month
)
, p AS (
    SELECT api_no, ln(oil_bbl) AS y,
           CAST((year(month) - year(min(month) OVER (PARTITION BY api_no))) * 12
                + month(month) - month(min(month) OVER (PARTITION BY api_no)) AS DOUBLE) AS t
    FROM wm WHERE oil_bbl > 0
)
SELECT api_no, count(*) AS n, exp(regr_intercept(y, t)) AS qi_bbl, -regr_slope(y, t) AS decline_per_month,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM p GROUP BY api_no HAVING count(*) >= 6
