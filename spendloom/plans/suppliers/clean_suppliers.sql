SELECT coalesce(nullif(supplier_name_normalized, ''), 'UNKNOWN') AS supplier_name_normalized,
    coalesce(nullif(COLUMNS(['practice', 'category', 'subcategory']), ''), 'UNAVAILABLE')
FROM supplier_master
WHERE regexp_full_match(supplier_name_normalized, '[A-Za-z\t-\r\x{85}\p{Z}]*')
    AND NOT regexp_matches(lower(supplier_name_normalized),
        'training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy')
