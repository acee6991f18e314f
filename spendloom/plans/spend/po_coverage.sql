WITH aliases AS (${smallest_aliases}),
orders AS (
    SELECT DISTINCT clientid::VARCHAR AS client, coalesce(org_name, supplier_name_original) AS supplier,
        year(po_created_date) AS order_year
    FROM po_lines LEFT JOIN aliases ON org_name_variation = supplier_name_original
),
lines AS (
    SELECT client_id, coalesce(org_name, supplier_name) AS proper_name, year(invoice_date) AS invoice_year, amount
    FROM (${checked_lines}) LEFT JOIN aliases ON org_name_variation = supplier_name
    WHERE client_id IS NOT NULL AND supplier_name IS NOT NULL AND invoice_date IS NOT NULL
),
judged AS (
    SELECT *, NOT EXISTS (
        FROM orders WHERE client = client_id AND supplier = proper_name AND invoice_year - order_year IN (0, 1)
    ) AS uncovered
    FROM lines
)
SELECT client_id, invoice_year::INTEGER AS invoice_year, count(DISTINCT proper_name) AS suppliers,
    count(DISTINCT proper_name) FILTER (uncovered) AS uncovered_suppliers,
    coalesce(sum(amount), 0)::DOUBLE AS spend, coalesce(sum(amount) FILTER (uncovered), 0)::DOUBLE AS uncovered_spend
FROM judged
GROUP BY 1, 2
