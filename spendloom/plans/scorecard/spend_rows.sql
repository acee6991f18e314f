SELECT supplier_name_normalized, client_id, spend,
    coalesce(nullif(COLUMNS(['practice', 'category', 'subcategory', 'region', 'country']), ''), 'UNAVAILABLE')
FROM (${spend_facts})
