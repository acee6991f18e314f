SELECT clientid, pr_number, h.supplier_id, l.supplier_name_original,
    if(isnan(l.value_pr_usd), NULL, l.value_pr_usd) AS value_pr_usd,
    h.loaded_at AS header_loaded_at, l.loaded_at AS line_loaded_at
FROM pr_header h JOIN pr_detail l USING (clientid, pr_number)
WHERE l.loaded_at BETWEEN h.loaded_at - INTERVAL 7 DAY AND h.loaded_at + INTERVAL 7 DAY
