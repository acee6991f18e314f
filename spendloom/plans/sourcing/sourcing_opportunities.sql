WITH markets AS (
    SELECT client_id, subcategory_l3_2022 AS subcategory, sum(amount)::DOUBLE AS spend
    FROM (${checked_lines})
    WHERE client_id IS NOT NULL AND trim(subcategory_l3_2022, ' ') <> '' AND subcategory_l3_2022 <> 'UNAVAILABLE'
    GROUP BY 1, 2
),
projects AS (
    SELECT sub_category AS subcategory, max(addressable_spend_usd) AS addressable, max(project_savings_usd) AS savings
    FROM s2c_summary JOIN s2c_detail USING (projectid)
    WHERE project_status = 'Completed'
    GROUP BY sub_category, projectid
),
rates AS (
    SELECT subcategory, count(*) AS n, sum(savings)::DOUBLE / sum(addressable)::DOUBLE AS savings_rate
    FROM projects WHERE addressable > 0 AND savings <= addressable GROUP BY ALL
)
SELECT client_id, subcategory, spend, coalesce(n, 0) AS benchmark_projects, savings_rate,
    spend * savings_rate AS expected_savings,
    row_number() OVER (PARTITION BY client_id ORDER BY expected_savings DESC NULLS LAST, subcategory)::INTEGER AS position
FROM markets LEFT JOIN rates USING (subcategory)
WHERE spend > 0 AND NOT EXISTS (
    FROM s2c_summary
    WHERE clientid = client_id AND sub_category = markets.subcategory AND project_status IN ('Completed', 'In Progress')
)
