WITH entrants AS (${project_suppliers})
SELECT a.supplier_name AS supplier_a, b.supplier_name AS supplier_b, count(*) AS shared_projects,
    count(*) FILTER (a.won AND NOT b.won) AS a_wins, count(*) FILTER (b.won AND NOT a.won) AS b_wins,
    count(*) FILTER (a.won AND b.won) AS both_win
FROM entrants a JOIN entrants b ON a.projectid = b.projectid AND a.supplier_name < b.supplier_name
GROUP BY ALL
HAVING shared_projects >= 2
