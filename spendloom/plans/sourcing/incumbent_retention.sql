WITH contests AS (
    SELECT projectid, max(project_savings_usd) AS savings,
        count(*) FILTER (award_status = 1) AS awards,
        count(*) FILTER (award_status = 1 AND incumbent_status = 1) AS incumbent_awards
    FROM s2c_detail
    GROUP BY ALL
    HAVING awards > 0 AND bool_or(incumbent_status = 1)
)
SELECT category,
    CASE incumbent_awards WHEN awards THEN 'retained' WHEN 0 THEN 'switched' ELSE 'shared' END AS outcome,
    count(*) AS project_count, coalesce(sum(addressable), 0)::DOUBLE AS addressable_usd,
    coalesce(sum(savings), 0)::DOUBLE AS savings_usd, savings_usd / nullif(addressable_usd, 0) AS savings_ratio
FROM contests JOIN (${latest_summaries}) USING (projectid)
GROUP BY 1, 2
