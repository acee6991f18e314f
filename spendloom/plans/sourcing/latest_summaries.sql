SELECT projectid, addressable_spend_usd AS addressable,
    coalesce(nullif(s.category, ''), 'UNAVAILABLE') AS category,
    coalesce(nullif(s.project_type, ''), 'UNAVAILABLE') AS project_type
FROM s2c_summary s
QUALIFY row_number() OVER (
    PARTITION BY projectid
    ORDER BY loaded_at DESC, addressable_spend_usd DESC NULLS LAST,
        s.category DESC NULLS LAST, s.project_type DESC NULLS LAST
) = 1
