WITH invoices AS (
    SELECT client_id, supplier_name, invoice_number, invoice_date, sum(amount) AS total
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM (${invoice_lines}))
    WHERE client_id IS NOT NULL AND supplier_name IS NOT NULL
        AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
    HAVING total > 0
)
SELECT client_id, supplier_name, invoice_number, invoice_date, total::DOUBLE AS invoice_total,
    lag(invoice_number) OVER alike AS previous_number,
    (invoice_date - lag(invoice_date) OVER alike)::INTEGER AS days_apart
FROM invoices
WINDOW alike AS (PARTITION BY client_id, supplier_name, total ORDER BY invoice_date, invoice_number)
QUALIFY previous_number <> invoice_number AND days_apart <= 7
