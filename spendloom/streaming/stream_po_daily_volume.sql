SELECT po_created_date::DATE AS order_day, coalesce(nullif(country, ''), 'UNAVAILABLE') AS country,
    count(*) FILTER (NOT late) AS on_time_lines, count(*) FILTER (late) AS late_lines,
    count(DISTINCT clientid) FILTER (NOT late) AS client_count
FROM (SELECT *, loaded_at > po_created_date + INTERVAL 7 DAY AS late FROM po_lines)
WHERE po_created_date IS NOT NULL
GROUP BY 1, 2
