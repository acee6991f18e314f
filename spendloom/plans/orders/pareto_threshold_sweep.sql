SELECT s.source, threshold::INTEGER AS threshold, count(supplier_name) AS names_kept,
    coalesce(sum(row_count), 0)::BIGINT AS rows_kept, min(row_count) AS smallest_count
FROM (SELECT unnest(['po', 'pr']) AS source, threshold FROM range(1, 101) t(threshold)) s
LEFT JOIN (${pareto_by_count}) r ON r.source = s.source AND share > 0 AND running_share <= threshold
GROUP BY 1, 2
