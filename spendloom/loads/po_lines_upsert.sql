SELECT clientid, po_number, line_number, supplier_name_original, line_currency, value_po, loaded_at,
    min(loaded_at) OVER same_line AS first_loaded_at, count(*) OVER same_line AS deliveries
FROM po_lines
WHERE clientid IS NOT NULL AND po_number IS NOT NULL AND line_number IS NOT NULL
WINDOW same_line AS (PARTITION BY clientid, po_number, line_number)
QUALIFY row_number() OVER (
    same_line ORDER BY loaded_at DESC, value_po DESC NULLS LAST,
        supplier_name_original DESC NULLS LAST, line_currency DESC NULLS LAST
) = 1
