WITH booked AS (
    SELECT l.*, CASE WHEN r.from_cur IS NULL THEN 0 ELSE r.rate_mult END AS booked_rate,
        booked_rate IS DISTINCT FROM rate_multiplier AS restated
    FROM (${converted_lines}) l
    LEFT JOIN fx_rates r ON r.from_cur = l.line_currency AND r.loaded_at <= l.loaded_at
        AND coalesce(r.effdt, 'infinity') <= coalesce(l.cutoff, 'infinity')
    WHERE convertible
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY r.effdt DESC NULLS LAST, r.rate_mult DESC NULLS LAST) = 1
)
SELECT line_currency, coalesce(strftime(po_created_date, '%Y-%m'), 'undated') AS order_month,
    count(*) AS line_count, count(*) FILTER (restated) AS restated_lines,
    (sum(coalesce(value_po::DECIMAL(19, 2) * booked_rate, value_po)) FILTER (restated))::DOUBLE AS booked_usd,
    (sum(value_usd) FILTER (restated))::DOUBLE AS final_usd
FROM booked
GROUP BY ALL
HAVING restated_lines > 0
