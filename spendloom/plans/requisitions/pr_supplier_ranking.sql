SELECT DISTINCT supplier_name_original AS supplier, supplier_id,
    count(pr_number) OVER (PARTITION BY supplier_name_original) AS supplier_pr_count
FROM pr_header
WHERE supplier_name_original IS NOT NULL
ORDER BY supplier_pr_count DESC
