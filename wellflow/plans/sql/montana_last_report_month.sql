-- Latest month each Montana well reported, compared as dates.
SELECT API_WELLNO, strftime(max(d), '%m/%Y') AS Month
FROM (SELECT API_WELLNO, try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y') AS d
      FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true))
WHERE d IS NOT NULL GROUP BY API_WELLNO
