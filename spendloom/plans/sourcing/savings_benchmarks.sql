WITH projects AS (
    SELECT *, savings > addressable AS outlier, savings::DOUBLE / addressable::DOUBLE AS rate
    FROM (SELECT projectid, max(project_savings_usd) AS savings FROM s2c_detail GROUP BY ALL)
    JOIN (${latest_summaries}) USING (projectid)
    WHERE addressable > 0 AND savings IS NOT NULL
)
SELECT category, project_type, count(*) AS project_count, count(*) FILTER (outlier) AS outlier_count,
    quantile_cont(rate, 0.25) FILTER (NOT outlier) AS rate_p25,
    quantile_cont(rate, 0.5) FILTER (NOT outlier) AS rate_p50,
    quantile_cont(rate, 0.75) FILTER (NOT outlier) AS rate_p75
FROM projects
GROUP BY ALL
