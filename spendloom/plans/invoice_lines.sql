SELECT *, customer_party_id AS client_id, normalized_supplier_name AS supplier_name,
    coalesce(nullif(practice_l1_2022, ''), 'UNAVAILABLE') AS practice,
    coalesce(nullif(category_l2_2022, ''), 'UNAVAILABLE') AS category,
    coalesce(nullif(subcategory_l3_2022, ''), 'UNAVAILABLE') AS subcategory,
    coalesce(nullif(location_region, ''), 'UNAVAILABLE') AS region,
    coalesce(nullif(location_country, ''), 'UNAVAILABLE') AS country,
    CASE WHEN regexp_full_match(total_spend, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(total_spend AS DECIMAL(28, 6)) END AS amount,
    coalesce(flag_aid_status = 'Pass' AND flag_priority = 'Priority'
        AND flag_removed_clients = 'Retained' AND flag_spend_legit = 'Legitimate', false) AS passed
FROM spend_raw
