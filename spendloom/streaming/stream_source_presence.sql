SELECT coalesce(org_name, supplier_name) AS supplier_name,
    bool_or(source = 'spend') AS is_in_spend, bool_or(source = 'po') AS is_in_p2ppo,
    bool_or(source = 'pr') AS is_in_p2ppr, bool_or(source = 's2c') AS is_in_s2c,
    min(m.loaded_at) AS first_seen, max(m.loaded_at) AS last_seen
FROM (${supplier_mentions}) m LEFT JOIN (${usable_aliases}) ON org_name_variation = supplier_name
GROUP BY 1
