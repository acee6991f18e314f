WITH suppliers AS (
    SELECT subcategory, country, supplier_name, sum(amount) AS net
    FROM (${checked_lines})
    WHERE supplier_name IS NOT NULL
    GROUP BY ALL
    HAVING net > 0
),
shares AS (
    SELECT *, net::DOUBLE / (sum(net) OVER (PARTITION BY subcategory, country))::DOUBLE AS share FROM suppliers
)
SELECT subcategory, country, count(*) AS supplier_count, sum(net)::DOUBLE AS spend, sum(share * share) AS concentration,
    first(supplier_name ORDER BY net DESC, supplier_name) AS top_supplier, max(share) AS top_share
FROM shares
GROUP BY ALL
