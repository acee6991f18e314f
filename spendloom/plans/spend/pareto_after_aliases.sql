WITH weights AS (
    SELECT 0 AS scope, coalesce(org_name, supplier_name) AS name, coalesce(sum(amount), 0) AS weight, 4 AS digits,
        count(DISTINCT supplier_name) AS spellings,
        coalesce(sum(amount) FILTER (NOT kept), 0)::DOUBLE AS missed_spend
    FROM (${checked_lines})
    LEFT JOIN (${pareto_by_amount}) USING (supplier_name)
    LEFT JOIN (${smallest_aliases}) ON org_name_variation = supplier_name
    GROUP BY ALL
)
SELECT name AS supplier_name, weights.weight::DOUBLE AS total_spend, share, spellings, missed_spend
FROM (${running_shares}) JOIN weights USING (name)
WHERE kept
