SELECT taxonomy_level::INTEGER AS taxonomy_level, geography_level::INTEGER AS geography_level,
    CASE WHEN taxonomy_level >= 1 THEN practice ELSE 'ALL' END AS practice,
    CASE WHEN taxonomy_level >= 2 THEN category ELSE 'ALL' END AS category,
    CASE WHEN taxonomy_level >= 3 THEN subcategory ELSE 'ALL' END AS subcategory,
    CASE WHEN geography_level >= 1 THEN region ELSE 'ALL' END AS region,
    CASE WHEN geography_level >= 2 THEN country ELSE 'ALL' END AS country,
    count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS spend,
    count(DISTINCT supplier_name) AS supplier_count, count(DISTINCT client_id) AS client_count
FROM (${checked_lines}), range(4) t(taxonomy_level), range(3) g(geography_level)
GROUP BY 1, 2, 3, 4, 5, 6, 7
