SELECT supplier_name AS supplier_name_normalized, practice, category, subcategory, region, country,
    coalesce(sum(amount), 0)::DOUBLE AS total_spend, count(DISTINCT client_id) AS spend_clients_num,
    count(*) AS spend_invoice_num
FROM (${checked_lines})
WHERE supplier_name IS NOT NULL
GROUP BY ALL
