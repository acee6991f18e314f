SELECT client_id,
    count(DISTINCT supplier_name) FILTER (kept) AS core_suppliers,
    count(DISTINCT supplier_name) FILTER (NOT kept) AS tail_suppliers,
    coalesce(sum(amount) FILTER (kept), 0)::DOUBLE AS core_spend,
    coalesce(sum(amount) FILTER (NOT kept), 0)::DOUBLE AS tail_spend,
    coalesce(sum(amount) FILTER (supplier_name IS NULL), 0)::DOUBLE AS unnamed_spend,
    tail_spend / nullif(sum(amount), 0)::DOUBLE AS tail_share
FROM (${checked_lines}) LEFT JOIN (${pareto_by_amount}) USING (supplier_name)
WHERE client_id IS NOT NULL
GROUP BY client_id
