SELECT line_currency, coalesce(strftime(po_created_date, '%Y-%m'), 'undated') AS order_month,
    CASE WHEN NOT has_rate THEN 'no_rate'
        WHEN rate_multiplier IS NULL THEN 'null_rate'
        WHEN po_created_date IS NULL THEN 'undated_order'
        WHEN effective_at < date_trunc('month', po_created_date) THEN 'old_rate' END AS problem,
    count(*) AS line_count, count(DISTINCT clientid) AS client_count, sum(value_po)::DOUBLE AS value_po
FROM (${converted_lines})
WHERE convertible AND problem IS NOT NULL
GROUP BY ALL
