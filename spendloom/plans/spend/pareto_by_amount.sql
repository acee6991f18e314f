WITH weights AS (
    SELECT 0 AS scope, supplier_name AS name, coalesce(sum(amount), 0) AS weight, 4 AS digits
    FROM (${checked_lines}) GROUP BY ALL
)
SELECT name AS supplier_name, position, weight::DOUBLE AS total_spend, share, running_share, kept
FROM (${running_shares})
