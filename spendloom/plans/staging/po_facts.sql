SELECT clientid, po_number, supplier_name_original,
    coalesce(org_name, supplier_name_original) AS supplier_name_normalized,
    region, country, po_created_date, line_currency, value_po::DOUBLE AS value_po,
    value_po_converted::DOUBLE AS value_po_converted, rate_multiplier::DOUBLE AS rate_multiplier,
    effective_at, po_date, share AS po_count_percentage
FROM (${converted_lines})
JOIN (${pareto_by_count}) ranked ON ranked.source = 'po' AND ranked.supplier_name = supplier_name_original
LEFT JOIN (${usable_aliases}) ON org_name_variation = supplier_name_original
WHERE kept
