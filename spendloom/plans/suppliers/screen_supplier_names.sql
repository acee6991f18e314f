SELECT supplier_name,
    CASE WHEN regexp_matches(translate(supplier_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy')
            THEN 'blocklist'
        WHEN regexp_full_match(supplier_name, '[0-9]+') THEN 'numeric'
        WHEN NOT regexp_full_match(supplier_name, '[A-Za-z\t-\r\x{85}\p{Z}]*') THEN 'characters' END AS reason,
    count(*) AS row_count, count(DISTINCT table_name)::INTEGER AS table_count
FROM (${supplier_mentions})
GROUP BY supplier_name
HAVING reason IS NOT NULL
