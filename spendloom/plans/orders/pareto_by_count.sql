WITH weights AS (
    SELECT source AS scope, supplier_name AS name, count(*) AS weight, 4 AS digits
    FROM (${supplier_mentions}) WHERE source IN ('po', 'pr') GROUP BY ALL
)
SELECT scope AS source, name AS supplier_name, position, weight AS row_count, share, running_share, kept
FROM (${running_shares})
