WITH lines AS (${checked_lines}),
weights AS (
    SELECT 0 AS scope, supplier_name AS name, coalesce(sum(amount), 0) AS weight, 0 AS digits FROM lines GROUP BY ALL
)
SELECT client_id, supplier_name AS supplier_name_normalized, amount::DOUBLE AS spend,
    location_region AS region, location_country AS country,
    practice_l1_2022 AS practice, category_l2_2022 AS category, subcategory_l3_2022 AS subcategory
FROM lines
WHERE supplier_name IN (SELECT name FROM (${running_shares}) WHERE kept)
ORDER BY supplier_name DESC
