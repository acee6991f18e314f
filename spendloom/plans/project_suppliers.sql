SELECT projectid, coalesce(org_name, orig_supplier_name) AS supplier_name,
    count(*) FILTER (rfp_invite_status = 1) > 0 AS invited,
    count(*) FILTER (participated_status = 1) > 0 AS bid,
    count(*) FILTER (award_status = 1) > 0 AS won,
    count(*) FILTER (award_status = 1) = 0 AND count(*) FILTER (award_status = 0) > 0 AS lost
FROM s2c_detail LEFT JOIN (${smallest_aliases}) ON orig_supplier_name = org_name_variation
WHERE projectid IS NOT NULL AND orig_supplier_name IS NOT NULL
GROUP BY ALL
