SELECT org_name_variation, min(org_name) AS org_name FROM (${usable_aliases}) GROUP BY ALL
