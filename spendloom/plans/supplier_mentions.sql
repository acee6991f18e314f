SELECT * FROM (
    SELECT 'spend_raw', 'spend', normalized_supplier_name, loaded_at FROM spend_raw
    UNION ALL SELECT 'po_lines', 'po', supplier_name_original, loaded_at FROM po_lines
    UNION ALL SELECT 'pr_header', 'pr', supplier_name_original, loaded_at FROM pr_header
    UNION ALL SELECT 'pr_detail', 'pr', supplier_name_original, loaded_at FROM pr_detail
    UNION ALL SELECT 's2c_detail', 's2c', orig_supplier_name, loaded_at FROM s2c_detail
) AS mentions(table_name, source, supplier_name, loaded_at)
WHERE supplier_name IS NOT NULL
