WITH weights AS (
    SELECT [category, region] AS scope, supplier_name AS name, coalesce(sum(amount), 0) AS weight, 4 AS digits
    FROM (${checked_lines}) GROUP BY ALL
)
SELECT scope[1] AS category, scope[2] AS region, name AS supplier_name, weight::DOUBLE AS total_spend,
    share, running_share
FROM (${running_shares})
WHERE kept
