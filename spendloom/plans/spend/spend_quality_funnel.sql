SELECT coalesce(nullif(client_id, ''), 'UNAVAILABLE') AS client_id, count(*) AS line_count,
    count(*) FILTER (flag_aid_status IS DISTINCT FROM 'Pass') AS failed_aid,
    count(*) FILTER (flag_priority IS DISTINCT FROM 'Priority') AS failed_priority,
    count(*) FILTER (flag_removed_clients IS DISTINCT FROM 'Retained') AS failed_removed,
    count(*) FILTER (flag_spend_legit IS DISTINCT FROM 'Legitimate') AS failed_legit,
    count(*) FILTER (passed) AS passed_lines,
    count(*) FILTER (passed AND amount IS NULL) AS unreadable_lines,
    coalesce(sum(amount) FILTER (passed), 0)::DOUBLE AS passed_spend,
    coalesce(sum(amount) FILTER (NOT passed), 0)::DOUBLE AS failed_spend
FROM (${invoice_lines})
GROUP BY 1
