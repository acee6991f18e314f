WITH histories AS (
    SELECT client_id, supplier_name, list(DISTINCT year(invoice_date)) AS years
    FROM (${checked_lines})
    WHERE client_id IS NOT NULL AND supplier_name IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(range(min(list_min(years)), max(list_max(years)) + 1)) AS this_year FROM histories
),
states AS (
    SELECT client_id, this_year, list_contains(years, this_year) AS now, list_contains(years, this_year - 1) AS before,
        list_min(years) = this_year AS debut
    FROM histories, calendar
)
SELECT client_id, this_year::INTEGER AS invoice_year,
    count(*) FILTER (now) AS active_suppliers,
    count(*) FILTER (debut) AS new_suppliers,
    count(*) FILTER (now AND before) AS retained_suppliers,
    count(*) FILTER (now AND NOT before AND NOT debut) AS returning_suppliers,
    count(*) FILTER (NOT now) AS lost_suppliers
FROM states
WHERE now OR before
GROUP BY ALL
