SELECT supplier_name_normalized, practice, category, subcategory, region, country,
    count(DISTINCT po_number) AS total_po_num_p2p,
    count(DISTINCT clientid) AS total_po_client_num_p2p,
    total_po_num_p2p / nullif(total_po_client_num_p2p, 0) AS average_po_per_client_num_p2p,
    coalesce(fsum(value), 0) AS total_po_value_num_p2p
FROM (SELECT DISTINCT * EXCLUDE (supplier_name_original) FROM (${order_rows}))
GROUP BY 1, 2, 3, 4, 5, 6
