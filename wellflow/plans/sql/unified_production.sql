-- North Dakota and Montana production rows in the seven-column text layout.
SELECT API_No AS API_NO, coalesce(Pool, '') AS POOL,
       strftime(m, '%Y/') || CAST(month(m) AS VARCHAR) || '/1' AS DATE,
       coalesce(upper(BBLS_Oil), '') AS OILBBL, coalesce(upper(BBLS_Water), '') AS WATERBBL,
       coalesce(upper(MCF_Gas), '') AS GASMCF, coalesce(upper(Days_Produced), '') AS DAYSPRODUCED
FROM (SELECT *, try_strptime(regexp_extract(Date, '^([0-9]{1,2})-([0-9]{4})', 0), '%m-%Y')::DATE AS m
      FROM nd_production)
WHERE NOT coalesce(length(trim(API_No)) = 0, true) AND m IS NOT NULL
UNION ALL
SELECT upper(API_WELLNO), '', strftime(m, '%Y/') || CAST(month(m) AS VARCHAR) || '/1',
       coalesce(upper(BBLS_OIL_COND), ''), coalesce(upper(BBLS_WTR), ''), coalesce(upper(MCF_GAS), ''),
       coalesce(upper(DAYS_PROD), '')
FROM (SELECT *, try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')::DATE AS m
      FROM mt_well_production)
WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true) AND m IS NOT NULL
