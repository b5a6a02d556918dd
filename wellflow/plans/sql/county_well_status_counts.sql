-- Distinct wells per county and well status in the unified index.
WITH idx AS (
    SELECT * FROM (
        SELECT coalesce(upper(API_No), '') AS API_NO, coalesce(upper(CurrentOperator), '') AS CURRENTOPERATOR, coalesce(upper(CurrentWellName), '') AS CURRENTWELLNAME,
               coalesce(upper(LeaseName), '') AS LEASENAME, coalesce(upper(LeaseNumber), '') AS LEASENUMBER, '' AS APPROVEDATE,
               coalesce(CAST(month(try_strptime(regexp_extract(SpudDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS VARCHAR) || '/' || CAST(day(try_strptime(regexp_extract(SpudDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS VARCHAR) || '/' || strftime(try_strptime(regexp_extract(SpudDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'), '%Y'), '') AS SPUDDATE, '' AS COMPLETIONDATE, coalesce(upper(TD), '') AS TD,
               coalesce(upper(CountyName), '') AS COUNTYNAME, coalesce(upper(FieldName), '') AS FIELDNAME, coalesce(upper(ProducedPools), '') AS PRODUCEDPOOLS,
               coalesce(upper(OilWaterGasCums), '') AS OILWATERGASCUMS, coalesce(upper(IPTDateOilWaterGas), '') AS IPTDATEOILWATERGAS,
               coalesce(upper(Slant), '') AS SLANT, coalesce(upper(Latitude), '') AS LATITUDE, coalesce(upper(Longitude), '') AS LONGITUDE,
               coalesce(upper(WellType), '') AS WELLTYPE, coalesce(upper(WellStatus), '') AS WELLSTATUS,
               coalesce(CAST(month(try_strptime(regexp_extract(WellStatusDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS VARCHAR) || '/' || CAST(day(try_strptime(regexp_extract(WellStatusDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS VARCHAR) || '/' || strftime(try_strptime(regexp_extract(WellStatusDate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'), '%Y'), '') AS WELLSTATUSDATE
        FROM nd_well_index
        UNION ALL
        SELECT coalesce(upper(w.API_WellNo), ''), coalesce(upper(w.CoName), ''), coalesce(upper(w.Well_Nm), ''), '', coalesce(l.Lease_Unit, ''),
               coalesce(CAST(month(try_strptime(regexp_extract(w.Dt_APD, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 0), '%Y-%m-%d')) AS VARCHAR) || '/' || CAST(day(try_strptime(regexp_extract(w.Dt_APD, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 0), '%Y-%m-%d')) AS VARCHAR) || '/' || strftime(try_strptime(regexp_extract(w.Dt_APD, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 0), '%Y-%m-%d'), '%Y'), ''), coalesce(CAST(month(try_strptime(regexp_extract(s.Dt_Spud, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS VARCHAR) || '/' || CAST(day(try_strptime(regexp_extract(s.Dt_Spud, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS VARCHAR) || '/' || strftime(try_strptime(regexp_extract(s.Dt_Spud, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y'), '%Y'), ''), coalesce(CAST(month(try_strptime(regexp_extract(w.Dt_Cmp, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 0), '%Y-%m-%d')) AS VARCHAR) || '/' || CAST(day(try_strptime(regexp_extract(w.Dt_Cmp, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 0), '%Y-%m-%d')) AS VARCHAR) || '/' || strftime(try_strptime(regexp_extract(w.Dt_Cmp, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 0), '%Y-%m-%d'), '%Y'), ''),
               coalesce(upper(w.DTD), ''), coalesce(upper(s.County), ''), coalesce(upper(w.Stat_Field), ''), '', '', '',
               coalesce(upper(CASE w.Slant WHEN 'V' THEN 'VERTICAL' WHEN 'D' THEN 'DIRECTIONAL' WHEN 'H' THEN 'HORIZONTAL'
                    WHEN 'R' THEN 'HORIZONTAL RE-DRILL/RE-ENTRY' WHEN 'X' THEN 'VERTICAL (CANCELED HORIZ.)'
                    WHEN 'Y' THEN 'DIRECTIONAL (CANCELED HORIZ.)' WHEN 'Z' THEN 'VERTICAL (CANCELED HORIZ. RE-DRILL)'
                    ELSE w.Slant END), ''),
               coalesce(upper(f.Wh_Lat), ''), coalesce(upper(f.Wh_Long), ''), coalesce(upper(w.Well_Typ), ''), coalesce(upper(w.Wl_Status), ''), ''
        FROM mt_well_data w
        JOIN (SELECT API_WELLNO, Lease_Unit FROM (
                  SELECT API_WELLNO, Lease_Unit, m, max(m) OVER (PARTITION BY API_WELLNO) AS last FROM (
                      SELECT API_WELLNO, Lease_Unit, date_trunc('month', try_strptime(regexp_extract(rpt_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 0), '%m/%d/%Y')) AS m
                      FROM mt_well_production WHERE NOT coalesce(length(trim(API_WELLNO)) = 0, true))
                  WHERE m IS NOT NULL)
              WHERE m = last) l ON l.API_WELLNO = w.API_WellNo
        JOIN mt_well_surface f ON replace(f.API, '-', '') = w.API_WellNo
        JOIN mt_well_search s ON replace(s.API_NO, '-', '') = w.API_WellNo
    ) WHERE API_NO <> ''
)
SELECT COUNTYNAME, WELLSTATUS, count(DISTINCT API_NO) AS wells FROM idx GROUP BY ALL
