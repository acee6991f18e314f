WITH proposals AS (
    SELECT supplier_name AS supplier_name_normalized, practice, category, subcategory
    FROM (${checked_lines})
    WHERE supplier_name IS NOT NULL AND 'UNAVAILABLE' NOT IN (practice, category, subcategory)
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY supplier_name ORDER BY count(*) DESC, practice, category, subcategory) = 1
),
kept AS (
    SELECT * FROM supplier_master
    WHERE ('UNAVAILABLE' NOT IN (practice, category, subcategory) AND '' NOT IN (practice, category, subcategory))
        OR supplier_name_normalized NOT IN (SELECT supplier_name_normalized FROM proposals)
)
SELECT *, 'kept' AS merge_action FROM kept
UNION ALL
SELECT *, if(supplier_name_normalized IN (SELECT supplier_name_normalized FROM supplier_master), 'updated', 'inserted')
FROM proposals ANTI JOIN kept USING (supplier_name_normalized)
