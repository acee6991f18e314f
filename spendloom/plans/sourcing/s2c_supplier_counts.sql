SELECT orig_supplier_name AS supplier_name, count(*) AS row_count
FROM (${joined_projects})
WHERE orig_supplier_name IS NOT NULL
GROUP BY ALL
