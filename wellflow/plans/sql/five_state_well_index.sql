-- One index of the wells of the five states that report by well.
SELECT w.state, w.api_no, w.operator, w.well_name, w.status, p.latitude, p.longitude
FROM (
    SELECT state, replace(trim(api), '-', '') AS api_no,
           max(nullif(trim(regexp_replace(upper(operator), '\s+', ' ', 'g')), '')) AS operator,
           max(nullif(trim(regexp_replace(upper(well_name), '\s+', ' ', 'g')), '')) AS well_name,
           max(nullif(trim(regexp_replace(upper(status), '\s+', ' ', 'g')), '')) AS status
    FROM (
        SELECT 'ND' AS state, API_No AS api, CurrentOperator AS operator, CurrentWellName AS well_name, WellStatus AS status FROM nd_well_index
        UNION ALL SELECT 'MT', API_WellNo, CoName, Well_Nm, Wl_Status FROM mt_well_data
        UNION ALL SELECT 'AK', API_WellNo, OpNo, WellName, CurrentStatus FROM ak_well_master
        UNION ALL SELECT 'NM', API, OPERATOR, WELL_NAME, COMPL_STATUS FROM nm_wells
        UNION ALL SELECT 'CA', APINumber, OperatorName, LeaseName, WellStatus FROM ca_gas_wells)
    WHERE replace(trim(api), '-', '') <> '' GROUP BY ALL
) w LEFT JOIN (
    SELECT state, api_no, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY state, api_no ORDER BY latitude DESC, longitude DESC) AS rn FROM (
            SELECT state, replace(trim(api), '-', '') AS api_no, CAST(trim(lat) AS DOUBLE) AS latitude, CAST(trim(lon) AS DOUBLE) AS longitude
            FROM (SELECT 'ND' AS state, API_No AS api, Latitude AS lat, Longitude AS lon FROM nd_well_index
                  UNION ALL SELECT 'MT', API, Wh_Lat, Wh_Long FROM mt_well_surface
                  UNION ALL SELECT 'AK', API_WellNo, Wh_Lat, Wh_Long FROM ak_well_master
                  UNION ALL SELECT 'NM', API, LATITUDE, LONGITUDE FROM nm_wells)
            WHERE regexp_full_match(trim(lat), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(trim(lon), '-?[0-9]+(\.[0-9]+)?')))
    WHERE rn = 1
) p ON w.state = p.state AND w.api_no = p.api_no
