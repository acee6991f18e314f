WITH aliases AS (${usable_aliases}),
variations AS (
    SELECT org_name_variation, count(*) AS alias_rows, count(DISTINCT org_name) AS target_count,
        bool_or(org_name <> org_name_variation AND org_name IN (
            SELECT further.org_name_variation FROM aliases further WHERE further.org_name <> further.org_name_variation
        )) AS is_chained
    FROM aliases
    GROUP BY org_name_variation
)
SELECT v.*, count(supplier_name_original) AS po_rows, po_rows * (alias_rows - 1) AS extra_po_rows
FROM variations v LEFT JOIN po_lines ON supplier_name_original = org_name_variation
WHERE alias_rows > 1 OR is_chained
GROUP BY 1, 2, 3, 4
