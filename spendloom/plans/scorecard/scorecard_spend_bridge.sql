SELECT l.practice,
    CASE WHEN NOT passed THEN 'failed_flags'
        WHEN l.supplier_name IS NULL THEN 'no_supplier'
        WHEN l.supplier_name NOT IN (SELECT supplier_name FROM (${pareto_by_amount}) WHERE kept) THEN 'below_cut'
        WHEN s.supplier_name_normalized IS NULL THEN 'no_spine_row'
        WHEN l.supplier_name IN (SELECT supplier_name FROM (${screen_supplier_names})) THEN 'invalid_name'
        ELSE 'reported' END AS outcome,
    count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS spend
FROM (${invoice_lines}) l
LEFT JOIN (${supplier_spine}) s ON s.supplier_name_normalized = l.supplier_name
    AND s.practice = l.practice AND s.category = l.category AND s.subcategory = l.subcategory
    AND s.region = l.region AND s.country = l.country
GROUP BY 1, 2
