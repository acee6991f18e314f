SELECT d.projectid, clientid, project_status, project_type,
    CASE WHEN region LIKE '%;%' THEN 'Global' ELSE region END AS region,
    CASE WHEN country LIKE '%;%' THEN 'Multiple' ELSE country END AS country,
    practice, category, sub_category, total_spend_project_usd, addressable_spend_usd,
    coalesce(org_name, orig_supplier_name) AS supplier_name, incumbent_status, preferred_status,
    rfp_invite_status, invited_reason, participated_status, participated_reason, award_status, award_reason,
    total_awarded_spend_usd, project_savings_usd,
    supplier_contact_name, supplier_contact_email, supplier_contact_phone, supplier_contact_location
FROM s2c_detail d
LEFT JOIN s2c_summary s ON d.projectid IS NOT DISTINCT FROM s.projectid
LEFT JOIN s2c_contact c ON d.projectid IS NOT DISTINCT FROM c.projectid
LEFT JOIN (${usable_aliases}) ON org_name_variation = orig_supplier_name
