SELECT supplier_name AS supplier_name_original, row_count, share, running_share
FROM (${pareto_by_count})
WHERE source = 'pr' AND kept
