WITH listed(source, name, practice, category, subcategory, region, country) AS (
    SELECT 's2c', supplier_name_normalized, practice, category, subcategory, region, country FROM (${sourcing_rows})
    UNION
    SELECT 'spend', supplier_name_normalized, practice, category, subcategory, region, country FROM (${spend_rows})
    UNION
    SELECT 'po', supplier_name_original, practice, category, subcategory, region, country FROM (${order_rows})
    UNION
    SELECT 'pr', supplier_name_original, practice, category, subcategory, region, country FROM (${requisition_rows})
),
aliases AS (${usable_aliases}),
renamed AS (
    SELECT listed.*, coalesce(org_name, name) AS proper
    FROM listed LEFT JOIN aliases ON org_name_variation = name
)
SELECT DISTINCT proper AS supplier_name_normalized, practice, category, subcategory, region, country,
    proper IN (SELECT org_name FROM aliases) AS is_normalized,
    proper IN (SELECT proper FROM renamed WHERE source = 's2c') AS is_in_s2c,
    proper IN (SELECT proper FROM renamed WHERE source = 'spend') AS is_in_spend,
    proper IN (SELECT proper FROM renamed WHERE source = 'po') AS is_in_p2ppo,
    proper IN (SELECT proper FROM renamed WHERE source = 'pr') AS is_in_p2ppr
FROM renamed
