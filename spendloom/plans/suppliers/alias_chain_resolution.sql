WITH RECURSIVE successors AS (
    SELECT org_name_variation AS name, min(org_name) FILTER (org_name <> org_name_variation) AS successor
    FROM (${usable_aliases})
    GROUP BY ALL
),
walks(path, next) AS (
    SELECT [name], successor FROM successors
    UNION ALL
    SELECT list_append(path, next), successor
    FROM walks LEFT JOIN successors ON name = next
    WHERE next IS NOT NULL AND NOT list_contains(path, next)
)
SELECT path[1] AS org_name_variation,
    CASE WHEN next IS NULL THEN path[-1] ELSE list_min(path[list_position(path, next):]) END AS final_name,
    CASE WHEN next IS NULL THEN len(path) - 1 END::INTEGER AS hops,
    next IS NOT NULL AS ends_in_ring
FROM walks
WHERE next IS NULL OR list_contains(path, next)
