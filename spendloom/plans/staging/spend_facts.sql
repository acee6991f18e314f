SELECT client_id, supplier_name AS supplier_name_normalized, amount::DOUBLE AS spend,
    location_region AS region, location_country AS country,
    practice_l1_2022 AS practice, category_l2_2022 AS category, subcategory_l3_2022 AS subcategory,
    share AS spend_percentage
FROM (${checked_lines}) JOIN (${pareto_by_amount}) USING (supplier_name)
WHERE kept
