WITH names AS (
    SELECT DISTINCT supplier_name_original AS name, regexp_replace(
        translate(supplier_name_original, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^a-z0-9\x{80}-\x{10FFFF}]', '', 'g') AS folded
    FROM po_lines
),
grams AS (
    SELECT name, gram, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, substring(folded, start, 3) AS gram
        FROM (SELECT *, unnest(range(1, length(folded) - 1)) AS start FROM names)
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
