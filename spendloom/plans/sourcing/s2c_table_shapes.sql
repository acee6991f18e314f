SELECT 's2c_summary' AS table_name, count(*) AS row_count, 11 AS column_count FROM s2c_summary
UNION ALL SELECT 's2c_detail', count(*), 12 FROM s2c_detail
UNION ALL SELECT 's2c_contact', count(*), 5 FROM s2c_contact
UNION ALL SELECT 'joined', count(*), 26 FROM (${joined_projects})
