SELECT coalesce(strftime(po_created_date, '%Y-%m'), 'undated') AS order_month,
    count(*) FILTER (loaded_at < '2024-01-01') AS rows_before, count(*) AS rows_after,
    rows_after > rows_before AS rewritten,
    count(DISTINCT (clientid, po_number)) FILTER (clientid IS NOT NULL AND po_number IS NOT NULL) AS order_count
FROM po_lines
GROUP BY 1
