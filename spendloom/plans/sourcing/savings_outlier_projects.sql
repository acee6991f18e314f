SELECT d.projectid, max(project_savings_usd) AS savings_usd, max(addressable_spend_usd) AS addressable_usd,
    CASE WHEN count(s.projectid) = 0 THEN 'no_summary'
        WHEN coalesce(addressable_usd, 0) = 0 THEN 'no_addressable'
        ELSE 'savings_too_high' END AS cause,
    count(DISTINCT orig_supplier_name) AS supplier_count
FROM s2c_detail d LEFT JOIN s2c_summary s ON s.projectid = d.projectid
WHERE d.projectid IS NOT NULL
GROUP BY d.projectid
HAVING savings_usd > coalesce(addressable_usd, 0)
