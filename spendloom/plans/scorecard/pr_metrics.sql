SELECT supplier_name_normalized, practice, category, subcategory, region, country,
    count(DISTINCT pr_number) AS total_pr_num_p2p,
    count(DISTINCT clientid) AS total_pr_client_num_p2p,
    total_pr_num_p2p / nullif(total_pr_client_num_p2p, 0) AS average_pr_per_client_num_p2p,
    coalesce(fsum(value_pr_usd), 0) AS total_pr_value_num_p2p
FROM (SELECT DISTINCT * EXCLUDE (supplier_name_original) FROM (${requisition_rows}))
GROUP BY 1, 2, 3, 4, 5, 6
