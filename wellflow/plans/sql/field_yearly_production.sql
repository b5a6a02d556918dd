-- Yearly volumes per county and field of North Dakota and Montana.
WITH months AS (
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
), wells AS (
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
), places AS (
    SELECT well, trim(COUNTYNAME) AS county, trim(FIELDNAME) AS field FROM (
        SELECT *, upper(trim(API_NO)) AS well,
               row_number() OVER (PARTITION BY upper(trim(API_NO)) ORDER BY trim(COUNTYNAME) DESC, trim(FIELDNAME) DESC) AS rn
        FROM wells)
    WHERE rn = 1
)
SELECT state, coalesce(county, '') AS county, coalesce(field, '') AS field, year(month) AS year,
       CAST(coalesce(sum(oil_bbl), 0) AS BIGINT) AS oil_bbl, CAST(coalesce(sum(gas_mcf), 0) AS BIGINT) AS gas_mcf,
       CAST(coalesce(sum(water_bbl), 0) AS BIGINT) AS water_bbl, count(DISTINCT api_no) AS wells
FROM months LEFT JOIN places ON upper(trim(api_no)) = well
GROUP BY ALL
