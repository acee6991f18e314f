SELECT clientid, pr_number, supplier_name_original,
    coalesce(org_name, supplier_name_original) AS supplier_name_normalized,
    region, country, if(isnan(value_pr_usd), NULL, value_pr_usd) AS value_pr_usd, pr_completion_date,
    share AS pr_count_percentage
FROM (SELECT * FROM pr_header UNION ALL BY NAME SELECT * FROM pr_detail)
JOIN (${pareto_by_count}) ranked ON ranked.source = 'pr' AND ranked.supplier_name = supplier_name_original
LEFT JOIN (${usable_aliases}) ON org_name_variation = supplier_name_original
WHERE kept
