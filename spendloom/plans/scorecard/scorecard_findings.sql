WITH verdicts AS (
    SELECT supplier_name_normalized AS name,
        name || practice || category || subcategory || region || country IS NULL AS incomplete_key,
        NOT list_bool_and([isfinite(value) FOR value IN numbers]) AS non_finite_other,
        NOT isfinite(total_spend) AS non_finite_total_spend,
        NOT isfinite(average_spend_per_client_num) AS non_finite_average_spend_per_client_num,
        NOT isfinite(total_po_value_num_p2p) AS non_finite_total_po_value_num_p2p,
        NOT isfinite(total_pr_value_num_p2p) AS non_finite_total_pr_value_num_p2p,
        NOT isfinite(cumulative_spend) AS non_finite_cumulative_spend,
        cumulative_spend < 0 AS negative_spend,
        is_outlier AS overclaimed_savings,
        awarded_projects_num_s2c > nullif(invited_projects_num_s2c, 0) AS uninvited_awards
    FROM (SELECT *, [*COLUMNS('(num|percentage|spend|savings|project)_s2c$')] AS numbers FROM (${assembled_scorecard}))
),
rules (rule, action, reason) AS (
    VALUES ('incomplete_key', 'block', 'a name or dimension is null'),
        ('non_finite_other', 'block', 'a count, ratio or sourcing amount is no number'),
        ('negative_spend', 'warn', 'credits exceed all other spend under this key'),
        ('overclaimed_savings', 'warn', 'the savings exceed the addressable spend'),
        ('uninvited_awards', 'warn', 'awards exceed invitations')
    UNION ALL
    SELECT 'non_finite_' || measure, 'withhold', 'the sum of ' || origin || ' is infinite or too large'
    FROM (
        VALUES ('total_spend', 'spend in spend_facts'),
            ('average_spend_per_client_num', 'spend in spend_facts'),
            ('total_po_value_num_p2p', 'value_po or value_po_converted in po_facts'),
            ('total_pr_value_num_p2p', 'value_pr_usd in pr_header or pr_detail'),
            ('cumulative_spend', 'the four totals')
    ) sums (measure, origin)
)
SELECT rule, action, count(*) FILTER (is_broken) AS row_count, min(name) FILTER (is_broken) AS example, reason
FROM rules
LEFT JOIN (FROM verdicts UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (name))))) USING (rule)
GROUP BY ALL
