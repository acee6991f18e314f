WITH headers AS (
    SELECT clientid, pr_number, count(*) AS n, fsum(if(isnan(value_pr_usd), NULL, value_pr_usd)) AS value
    FROM pr_header GROUP BY ALL
),
lines AS (
    SELECT clientid, pr_number, count(*) AS n, fsum(if(isnan(value_pr_usd), NULL, value_pr_usd)) AS value
    FROM pr_detail GROUP BY ALL
)
SELECT clientid, pr_number, coalesce(headers.n, 0) AS header_rows, coalesce(lines.n, 0) AS line_rows,
    coalesce(headers.value, 0) AS header_value, coalesce(lines.value, 0) AS line_value,
    CASE WHEN header_rows = 0 THEN 'no_header'
        WHEN line_rows = 0 THEN 'no_lines'
        WHEN header_rows > 1 THEN 'repeated_header'
        WHEN abs(header_value - line_value) > 0.005 THEN 'value_differs' END AS problem
FROM headers FULL JOIN lines USING (clientid, pr_number)
WHERE clientid IS NOT NULL AND pr_number IS NOT NULL AND problem IS NOT NULL
