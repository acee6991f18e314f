-- Every order line with the best of all the rates that fit it.
WITH lines AS (
    SELECT *, row_number() OVER () AS line_id,
        coalesce(value_po > 0 AND line_currency NOT IN ('', 'USD'), false) AS convertible,
        last_day(po_created_date) + po_created_date::TIME AS cutoff
    FROM po_lines
),
rated AS (
    SELECT l.*, r.from_cur IS NOT NULL AS has_rate, r.effdt AS effective_at,
        CASE WHEN r.from_cur IS NOT NULL THEN r.rate_mult WHEN convertible THEN 0 END AS rate_multiplier
    FROM lines l
    LEFT JOIN fx_rates r ON r.from_cur = CASE WHEN convertible THEN l.line_currency END
        AND coalesce(r.effdt, 'infinity') <= coalesce(l.cutoff, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY r.effdt DESC NULLS LAST, r.rate_mult DESC NULLS LAST) = 1
)
SELECT *, value_po::DECIMAL(19, 2) * rate_multiplier AS value_po_converted,
    coalesce(value_po_converted, value_po) AS value_usd
FROM rated
