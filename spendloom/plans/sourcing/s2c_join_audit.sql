SELECT projectid,
    count(*) FILTER (kind = 'summary') AS summary_rows,
    count(*) FILTER (kind = 'detail') AS detail_rows,
    count(*) FILTER (kind = 'contact') AS contact_rows,
    count(*) FILTER (kind = 'staged') AS staged_rows,
    coalesce(sum(savings) FILTER (kind = 'detail'), 0)::DOUBLE AS source_savings,
    coalesce(sum(savings) FILTER (kind = 'staged'), 0)::DOUBLE AS staged_savings
FROM (
    SELECT 'detail' AS kind, projectid, project_savings_usd AS savings FROM s2c_detail
    UNION ALL SELECT 'staged', projectid, project_savings_usd FROM (${s2c_facts})
    UNION ALL SELECT 'summary', projectid, NULL FROM s2c_summary
    UNION ALL SELECT 'contact', projectid, NULL FROM s2c_contact
)
GROUP BY ALL
HAVING summary_rows = 0 OR staged_rows > detail_rows
