-- Monthly volumes per well in the five states that report by well.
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
), raw AS (
    SELECT 'AK' AS state, API_WellNo AS api, try_strptime(regexp_extract(ReportDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), '%m/%d/%Y') AS day,
           ProdOil AS oil, ProdGas AS gas, ProdWater AS water, ProdDays AS days
    FROM (SELECT DISTINCT * FROM ak_well_production)
    UNION ALL
    SELECT 'CA', w.APINumber, try_strptime(ProductionDate, '%Y-%m-%d'), OilorCondensateProduced, GasProduced_MCF, WaterProduced_BBL, DaysProducing
    FROM (SELECT DISTINCT * FROM ca_gas_production) p JOIN (SELECT DISTINCT PWT__ID, APINumber FROM ca_gas_wells) w ON p.PWT__ID = w.PWT__ID
    UNION ALL
    SELECT 'NM', API, try_strptime(Year || '-' || m, '%Y-%m'), oil, gas, water, days
    FROM (SELECT API, Year, unnest(range(1, 13)) AS m, unnest([Oil1, Oil2, Oil3, Oil4, Oil5, Oil6, Oil7, Oil8, Oil9, Oil10, Oil11, Oil12]) AS oil,
                 unnest([Gas1, Gas2, Gas3, Gas4, Gas5, Gas6, Gas7, Gas8, Gas9, Gas10, Gas11, Gas12]) AS gas,
                 unnest([Water1, Water2, Water3, Water4, Water5, Water6, Water7, Water8, Water9, Water10, Water11, Water12]) AS water,
                 unnest([Days1, Days2, Days3, Days4, Days5, Days6, Days7, Days8, Days9, Days10, Days11, Days12]) AS days
          FROM (SELECT DISTINCT * FROM nm_county_production))
    WHERE trim(concat(oil, gas, water, days)) <> ''
)
SELECT state, api_no, month, oil_bbl, gas_mcf, water_bbl, days_produced FROM wm
UNION ALL
SELECT state, replace(trim(api), '-', '') AS api_no, date_trunc('month', day)::DATE AS month,
       CAST(sum(CASE WHEN regexp_full_match(trim(oil), '[0-9]+') THEN TRY_CAST(trim(oil) AS BIGINT) END) AS BIGINT),
       CAST(sum(CASE WHEN regexp_full_match(trim(gas), '[0-9]+') THEN TRY_CAST(trim(gas) AS BIGINT) END) AS BIGINT),
       CAST(sum(CASE WHEN regexp_full_match(trim(water), '[0-9]+') THEN TRY_CAST(trim(water) AS BIGINT) END) AS BIGINT),
       max(CASE WHEN regexp_full_match(trim(days), '[0-9]+') THEN TRY_CAST(trim(days) AS BIGINT) END)
FROM raw WHERE day IS NOT NULL AND replace(trim(api), '-', '') <> '' GROUP BY ALL
