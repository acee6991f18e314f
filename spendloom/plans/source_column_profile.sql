WITH declared(table_name, column_name, column_type) AS (
    SELECT 'spend_raw', column_name, column_type FROM (DESCRIBE spend_raw)
    UNION ALL SELECT 'po_lines', column_name, column_type FROM (DESCRIBE po_lines)
    UNION ALL SELECT 'fx_rates', column_name, column_type FROM (DESCRIBE fx_rates)
    UNION ALL SELECT 'pr_header', column_name, column_type FROM (DESCRIBE pr_header)
    UNION ALL SELECT 'pr_detail', column_name, column_type FROM (DESCRIBE pr_detail)
    UNION ALL SELECT 's2c_summary', column_name, column_type FROM (DESCRIBE s2c_summary)
    UNION ALL SELECT 's2c_detail', column_name, column_type FROM (DESCRIBE s2c_detail)
    UNION ALL SELECT 's2c_contact', column_name, column_type FROM (DESCRIBE s2c_contact)
    UNION ALL SELECT 'supplier_aliases', column_name, column_type FROM (DESCRIBE supplier_aliases)
    UNION ALL SELECT 'supplier_master', column_name, column_type FROM (DESCRIBE supplier_master)
),
cells(table_name, column_name, text) AS (
    SELECT 'spend_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM spend_raw)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'po_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM po_lines)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'fx_rates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fx_rates)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'pr_header', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pr_header)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'pr_detail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pr_detail)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 's2c_summary', * FROM (SELECT COLUMNS(*)::VARCHAR FROM s2c_summary)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 's2c_detail', * FROM (SELECT COLUMNS(*)::VARCHAR FROM s2c_detail)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 's2c_contact', * FROM (SELECT COLUMNS(*)::VARCHAR FROM s2c_contact)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'supplier_aliases', * FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier_aliases)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'supplier_master', * FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier_master)
        UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
),
typed AS (
    SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text, cells.column_name IS NOT NULL AS is_cell,
        CASE WHEN column_type <> 'DOUBLE' THEN text
            WHEN text = '-0.0' THEN '0.0'
            WHEN text NOT LIKE '%nan' THEN text END AS value
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (is_cell) AS row_count,
    count(*) FILTER (is_cell AND value IS NULL) AS null_count, count(DISTINCT value) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM typed
GROUP BY table_name, column_name, is_text
