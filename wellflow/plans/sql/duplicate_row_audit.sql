-- Rows, distinct rows and repeated rows of every raw well table.
SELECT 'nd_production' AS table_name, (SELECT count(*) FROM nd_production) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM nd_production)) AS distinct_rows, (SELECT count(*) FROM nd_production) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nd_production)) AS repeated_rows
UNION ALL
SELECT 'nd_well_index' AS table_name, (SELECT count(*) FROM nd_well_index) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM nd_well_index)) AS distinct_rows, (SELECT count(*) FROM nd_well_index) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nd_well_index)) AS repeated_rows
UNION ALL
SELECT 'mt_well_production' AS table_name, (SELECT count(*) FROM mt_well_production) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_production)) AS distinct_rows, (SELECT count(*) FROM mt_well_production) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_production)) AS repeated_rows
UNION ALL
SELECT 'mt_lease_production' AS table_name, (SELECT count(*) FROM mt_lease_production) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_lease_production)) AS distinct_rows, (SELECT count(*) FROM mt_lease_production) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_lease_production)) AS repeated_rows
UNION ALL
SELECT 'mt_well_data' AS table_name, (SELECT count(*) FROM mt_well_data) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_data)) AS distinct_rows, (SELECT count(*) FROM mt_well_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_data)) AS repeated_rows
UNION ALL
SELECT 'mt_well_search' AS table_name, (SELECT count(*) FROM mt_well_search) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_search)) AS distinct_rows, (SELECT count(*) FROM mt_well_search) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_search)) AS repeated_rows
UNION ALL
SELECT 'mt_well_surface' AS table_name, (SELECT count(*) FROM mt_well_surface) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_surface)) AS distinct_rows, (SELECT count(*) FROM mt_well_surface) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mt_well_surface)) AS repeated_rows
UNION ALL
SELECT 'tx_lease_cycle' AS table_name, (SELECT count(*) FROM tx_lease_cycle) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_lease_cycle)) AS distinct_rows, (SELECT count(*) FROM tx_lease_cycle) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_lease_cycle)) AS repeated_rows
UNION ALL
SELECT 'tx_well_completion' AS table_name, (SELECT count(*) FROM tx_well_completion) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_well_completion)) AS distinct_rows, (SELECT count(*) FROM tx_well_completion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_well_completion)) AS repeated_rows
UNION ALL
SELECT 'report_files' AS table_name, (SELECT count(*) FROM report_files) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM report_files)) AS distinct_rows, (SELECT count(*) FROM report_files) - (SELECT count(*) FROM (SELECT DISTINCT * FROM report_files)) AS repeated_rows
