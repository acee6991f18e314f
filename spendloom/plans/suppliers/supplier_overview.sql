WITH amounts(kind, name, amount) AS (
    SELECT 'invoiced', supplier_name, amount::DOUBLE FROM (${checked_lines})
    UNION ALL SELECT 'ordered', supplier_name_original, value_usd::DOUBLE FROM (${converted_lines})
    UNION ALL SELECT 'requested', supplier_name_original, if(isnan(value_pr_usd), NULL, value_pr_usd) FROM pr_header
    UNION ALL SELECT 'awarded', orig_supplier_name, if(award_status = 1, total_awarded_spend_usd, 0)::DOUBLE
        FROM s2c_detail
)
SELECT coalesce(org_name, name) AS supplier_name,
    fsum(coalesce(amount, 0)) FILTER (kind = 'invoiced') AS invoiced_usd,
    fsum(coalesce(amount, 0)) FILTER (kind = 'ordered') AS ordered_usd,
    fsum(coalesce(amount, 0)) FILTER (kind = 'requested') AS requested_usd,
    fsum(coalesce(amount, 0)) FILTER (kind = 'awarded') AS awarded_usd,
    count(DISTINCT kind)::INTEGER AS source_count
FROM amounts LEFT JOIN (${smallest_aliases}) ON org_name_variation = name
WHERE name IS NOT NULL
GROUP BY ALL
