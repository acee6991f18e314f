WITH losses AS (
    SELECT supplier_name_original, clientid, po_number, region, country, value_usd,
        count(DISTINCT line_number) - 1 AS lost
    FROM (${converted_lines})
    WHERE supplier_name_original IS NOT NULL AND clientid IS NOT NULL AND po_number IS NOT NULL
        AND line_number IS NOT NULL AND value_po IS NOT NULL
    GROUP BY ALL
    HAVING lost > 0
)
SELECT supplier_name_original, sum(lost)::BIGINT AS lost_lines, fsum(lost * value_usd::DOUBLE) AS lost_usd,
    count(DISTINCT (clientid, po_number)) AS order_count
FROM losses
GROUP BY ALL
