SELECT clientid, po_number, line_number, l.loaded_at, supplier_name_original,
    coalesce(org_name, supplier_name_original) AS supplier_name_normalized,
    line_currency, value_po, effective_at, rate_multiplier, value_usd
FROM (${convert_currency}) l LEFT JOIN (${usable_aliases}) ON org_name_variation = supplier_name_original
