WITH suppliers AS (
    SELECT subcategory, country, supplier_name_normalized, fsum(cumulative_spend) AS cumulative_spend,
        fsum(total_savings_s2c) / nullif(fsum(total_addressable_spend_s2c), 0) AS savings_ratio,
        max(awarded_invited_supplier_percentage_s2c) AS award_rate
    FROM (${supplier_scorecard})
    WHERE NOT is_outlier
    GROUP BY ALL
)
SELECT subcategory, country,
    row_number() OVER (
        PARTITION BY subcategory, country ORDER BY round(cumulative_spend, 6) DESC, supplier_name_normalized
    )::INTEGER AS position,
    supplier_name_normalized, cumulative_spend, savings_ratio, award_rate
FROM suppliers
QUALIFY position <= 5
