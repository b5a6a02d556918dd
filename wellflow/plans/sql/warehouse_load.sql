-- Rows written per warehouse table.
SELECT 'texas_lease_cycle' AS table_name, count(*) AS row_count FROM tx_lease_cycle
UNION ALL
SELECT 'texas_well_completion' AS table_name, count(*) AS row_count FROM tx_well_completion
UNION ALL
SELECT 'montana_lease_prod' AS table_name, count(*) AS row_count FROM mt_lease_production
UNION ALL
SELECT 'montana_prod_well' AS table_name, count(*) AS row_count FROM mt_well_production
UNION ALL
SELECT 'montana_well_data' AS table_name, count(*) AS row_count FROM mt_well_data
UNION ALL
SELECT 'montana_search_well' AS table_name, count(*) AS row_count FROM mt_well_search
