WITH lines AS (${checked_lines}),
weights AS (
    SELECT scope, supplier_name AS name, coalesce(sum(amount), 0) AS weight, 4 AS digits
    FROM (SELECT DISTINCT year(loaded_at) AS scope FROM lines) JOIN lines ON year(loaded_at) <= scope
    GROUP BY ALL
)
SELECT scope::INTEGER AS load_year, name AS supplier_name, if(kept, 'entered', 'left') AS change_type,
    weight::DOUBLE AS total_spend
FROM (${running_shares})
QUALIFY kept <> lag(kept, 1, false) OVER (PARTITION BY name ORDER BY scope)
