WITH earlier AS (
    WITH spend_raw AS (FROM main.spend_raw WHERE loaded_at < '2023-10-01'),
    po_lines AS (FROM main.po_lines WHERE loaded_at < '2023-10-01'),
    fx_rates AS (FROM main.fx_rates WHERE loaded_at < '2023-10-01'),
    pr_header AS (FROM main.pr_header WHERE loaded_at < '2023-10-01'),
    pr_detail AS (FROM main.pr_detail WHERE loaded_at < '2023-10-01'),
    s2c_summary AS (FROM main.s2c_summary WHERE loaded_at < '2023-10-01'),
    s2c_detail AS (FROM main.s2c_detail WHERE loaded_at < '2023-10-01'),
    s2c_contact AS (FROM main.s2c_contact WHERE loaded_at < '2023-10-01'),
    supplier_aliases AS (FROM main.supplier_aliases WHERE loaded_at < '2023-10-01')
    SELECT supplier_name_normalized, practice, category, subcategory, region, country,
        sum(cumulative_spend) AS old_spend
    FROM (${supplier_scorecard})
    GROUP BY ALL
),
latest AS (
    SELECT supplier_name_normalized, practice, category, subcategory, region, country,
        sum(cumulative_spend) AS new_spend
    FROM (${supplier_scorecard})
    GROUP BY ALL
)
SELECT supplier_name_normalized, practice, category, subcategory, region, country,
    CASE WHEN old_spend IS NULL THEN 'added' WHEN new_spend IS NULL THEN 'removed' ELSE 'revalued' END AS change_type,
    old_spend, new_spend
FROM earlier FULL JOIN latest USING (supplier_name_normalized, practice, category, subcategory, region, country)
WHERE coalesce(abs(new_spend - old_spend) > 0.001, true)
