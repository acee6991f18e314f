WITH entrants AS (${project_suppliers}),
wins AS (
    SELECT supplier_name, NOT EXISTS (
        FROM entrants rival WHERE rival.projectid = e.projectid AND rival.supplier_name <> e.supplier_name AND rival.bid
    ) AS uncontested
    FROM entrants e
    WHERE won
)
SELECT supplier_name, count(*) AS awards, count(*) FILTER (uncontested) AS uncontested_awards,
    uncontested_awards / awards AS uncontested_share
FROM wins
GROUP BY supplier_name
