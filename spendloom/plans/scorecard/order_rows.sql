SELECT supplier_name_normalized, supplier_name_original, clientid, po_number,
    coalesce(value_po_converted, value_po) AS value,
    coalesce(nullif(COLUMNS(['practice', 'category', 'subcategory', 'region', 'country']), ''), 'UNAVAILABLE')
FROM (${po_facts}) LEFT JOIN supplier_master USING (supplier_name_normalized)
