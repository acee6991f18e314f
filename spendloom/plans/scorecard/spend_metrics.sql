SELECT supplier_name_normalized, practice, category, subcategory, region, country,
    coalesce(fsum(spend), 0) AS total_spend,
    count(DISTINCT client_id) AS spend_clients_num,
    total_spend / nullif(spend_clients_num, 0) AS average_spend_per_client_num,
    count(*) AS spend_invoice_num
FROM (${spend_rows})
GROUP BY 1, 2, 3, 4, 5, 6
