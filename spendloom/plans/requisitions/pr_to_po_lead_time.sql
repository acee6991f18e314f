SELECT h.clientid, pr_number, h.supplier_name_original, pr_completion_date, po_number, po_created_date,
    date_diff('microsecond', pr_completion_date, po_created_date) / 3600e6 AS lead_hours
FROM pr_header h
LEFT JOIN (SELECT * FROM po_lines WHERE po_number IS NOT NULL) o
    ON o.clientid::VARCHAR = h.clientid AND o.supplier_name_original = h.supplier_name_original
    AND po_created_date BETWEEN pr_completion_date AND pr_completion_date + INTERVAL 30 DAY
WHERE h.clientid IS NOT NULL AND pr_number IS NOT NULL
    AND h.supplier_name_original IS NOT NULL AND pr_completion_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY h.clientid, pr_number, h.supplier_name_original, pr_completion_date ORDER BY po_created_date, po_number
) = 1
