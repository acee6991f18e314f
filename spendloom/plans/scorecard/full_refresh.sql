SELECT 'spend_facts' AS table_name, count(*) AS row_count, 9 AS column_count,
    count(DISTINCT supplier_name_normalized) AS supplier_count, coalesce(fsum(spend), 0) AS amount_total
FROM (${spend_facts})
UNION ALL
SELECT 'po_facts', count(*), 14, count(DISTINCT supplier_name_normalized),
    coalesce(fsum(coalesce(value_po_converted, value_po)), 0)
FROM (${po_facts})
UNION ALL
SELECT 'pr_facts', count(*), 9, count(DISTINCT supplier_name_normalized), coalesce(fsum(value_pr_usd), 0)
FROM (${pr_facts})
UNION ALL
SELECT 's2c_facts', count(*), 26, count(DISTINCT supplier_name), coalesce(sum(total_spend_project_usd), 0)::DOUBLE
FROM (${s2c_facts})
UNION ALL
SELECT 'supplier_scorecard', count(*), 55, count(DISTINCT supplier_name_normalized), coalesce(fsum(cumulative_spend), 0)
FROM (${supplier_scorecard})
