WITH gaps AS (
    SELECT *, po_created_date > lag(po_created_date) OVER timeline + INTERVAL 24 HOUR AS after_gap
    FROM po_lines
    WHERE clientid IS NOT NULL AND supplier_name_original IS NOT NULL
        AND po_number IS NOT NULL AND po_created_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY clientid, supplier_name_original ORDER BY po_created_date)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER timeline AS burst
    FROM gaps
    WINDOW timeline AS (PARTITION BY clientid, supplier_name_original ORDER BY po_created_date)
)
SELECT clientid, supplier_name_original, min(po_created_date) AS first_created, max(po_created_date) AS last_created,
    count(DISTINCT po_number) AS order_count, count(*) AS line_count
FROM numbered
GROUP BY clientid, supplier_name_original, burst
HAVING order_count >= 2
