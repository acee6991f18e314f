WITH aliases AS (${smallest_aliases}),
awards AS (
    SELECT clientid, sub_category, list(DISTINCT coalesce(org_name, orig_supplier_name)) AS winners
    FROM s2c_detail JOIN s2c_summary USING (projectid)
    LEFT JOIN aliases ON org_name_variation = orig_supplier_name
    WHERE award_status = 1 AND orig_supplier_name IS NOT NULL AND sub_category <> ''
    GROUP BY ALL
),
judged AS (
    SELECT client_id, sub_category, amount, len(winners) AS awarded_suppliers,
        coalesce(list_contains(winners, coalesce(org_name, supplier_name)), false) AS on_contract
    FROM (${checked_lines})
    JOIN awards ON clientid = client_id AND sub_category = subcategory_l3_2022
    LEFT JOIN aliases ON org_name_variation = supplier_name
)
SELECT client_id, sub_category AS subcategory, awarded_suppliers,
    coalesce(sum(amount) FILTER (on_contract), 0)::DOUBLE AS on_contract_spend,
    coalesce(sum(amount) FILTER (NOT on_contract), 0)::DOUBLE AS off_contract_spend,
    count(*) FILTER (NOT on_contract) AS off_contract_lines
FROM judged
GROUP BY ALL
