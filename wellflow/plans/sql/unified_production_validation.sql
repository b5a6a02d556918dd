-- Production rows rejected by the unified layout, with the reason.
SELECT 'nd_production' AS source_table, API_No AS api_raw, Date AS date_raw,
       CASE WHEN coalesce(length(trim(API_No)) = 0, true) THEN 'missing_api' ELSE 'bad_date' END AS reason
FROM nd_production
WHERE coalesce(length(trim(API_No)) = 0, true)
   OR try_strptime(regexp_extract(Date, '^([0-9]{1,2})-([0-9]{4})', 0), '%m-%Y') IS NULL
UNION ALL
SELECT 'mt_well_production', API_WELLNO, rpt_date,
       CASE WHEN coalesce(length(trim(API_WELLNO)) = 0, true) THEN 'missing_api' ELSE 'bad_date' END
FROM mt_well_production
WHERE coalesce(length(trim(API_WELLNO)) = 0, true)
   OR try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y') IS NULL
