WITH months AS (
    SELECT coalesce(org_name, supplier_name_original) AS supplier_name,
        date_trunc('month', po_created_date)::DATE AS order_month,
        count(*) AS line_count, coalesce(sum(value_usd), 0) AS value
    FROM (${converted_lines}) LEFT JOIN (${smallest_aliases}) ON org_name_variation = supplier_name_original
    WHERE supplier_name_original IS NOT NULL AND po_created_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.supplier_name, m.order_month, m.line_count, m.value::DOUBLE AS value_usd,
    (sum(past.value) FILTER (date_diff('month', past.order_month, m.order_month) < 12))::DOUBLE AS trailing_12m_usd,
    (sum(past.value) FILTER (date_diff('month', past.order_month, m.order_month) = 12))::DOUBLE AS year_before_usd
FROM months m JOIN months past ON past.supplier_name = m.supplier_name AND past.order_month <= m.order_month
GROUP BY ALL
