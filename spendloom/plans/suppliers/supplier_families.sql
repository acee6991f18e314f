WITH RECURSIVE links AS (
    SELECT unnest([org_name, org_name_variation]) AS here, unnest([org_name_variation, org_name]) AS there
    FROM supplier_aliases
    WHERE org_name <> '' AND org_name_variation <> ''
),
spend AS (
    SELECT supplier_name AS relative, sum(amount) AS amount
    FROM (${checked_lines}) WHERE supplier_name IS NOT NULL GROUP BY ALL
),
reachable(supplier_name, relative) AS (
    SELECT name, name FROM (SELECT here AS name FROM links UNION SELECT relative FROM spend)
    UNION
    SELECT supplier_name, there FROM reachable JOIN links ON here = relative
)
SELECT supplier_name, min(relative) AS family_name, count(*) AS family_size,
    coalesce(sum(amount), 0)::DOUBLE AS family_spend
FROM reachable LEFT JOIN spend USING (relative)
GROUP BY ALL
