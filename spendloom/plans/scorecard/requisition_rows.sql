SELECT supplier_name_normalized, supplier_name_original, clientid, pr_number, value_pr_usd,
    coalesce(nullif(COLUMNS(['practice', 'category', 'subcategory', 'region', 'country']), ''), 'UNAVAILABLE')
FROM (${pr_facts}) LEFT JOIN supplier_master USING (supplier_name_normalized)
