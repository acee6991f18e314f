WITH aliases AS (SELECT DISTINCT org_name, org_name_variation FROM (${usable_aliases})),
spellings AS (
    SELECT source, supplier_name AS raw_name, count(*) AS source_rows FROM (${supplier_mentions}) GROUP BY ALL
)
SELECT source, raw_name, coalesce(org_name, raw_name) AS supplier_name, org_name IS NOT NULL AS has_alias,
    coalesce(org_name, raw_name) IN (SELECT proper.org_name FROM aliases proper) AS is_normalized, source_rows
FROM spellings LEFT JOIN aliases ON org_name_variation = raw_name
