SELECT * EXCLUDE (supplier_name, practice, category, sub_category, region, country),
    supplier_name AS supplier_name_normalized,
    coalesce(nullif(practice, ''), 'UNAVAILABLE') AS practice,
    coalesce(nullif(category, ''), 'UNAVAILABLE') AS category,
    coalesce(nullif(sub_category, ''), 'UNAVAILABLE') AS subcategory,
    coalesce(nullif(region, ''), 'UNAVAILABLE') AS region,
    coalesce(nullif(country, ''), 'UNAVAILABLE') AS country
FROM (${s2c_facts})
WHERE supplier_name IS NOT NULL
