WITH lines AS (FROM (${checked_lines}) WHERE invoice_date IS NOT NULL),
projects AS (
    SELECT projectid, clientid, sub_category, min(loaded_at)::DATE AS completed_on
    FROM s2c_summary
    WHERE project_status = 'Completed' AND projectid IS NOT NULL AND clientid IS NOT NULL
        AND trim(sub_category, ' ') <> '' AND sub_category <> 'UNAVAILABLE'
    GROUP BY ALL
),
compared AS (
    SELECT projectid, clientid, sub_category, completed_on,
        coalesce(sum(amount) FILTER (completed_on - invoice_date BETWEEN 1 AND 365), 0) AS earlier,
        coalesce(sum(amount) FILTER (invoice_date - completed_on BETWEEN 0 AND 364), 0) AS later
    FROM projects LEFT JOIN lines ON client_id = clientid AND subcategory_l3_2022 = sub_category
    GROUP BY ALL
)
SELECT projectid, clientid, sub_category, completed_on,
    (SELECT max(project_savings_usd) FROM s2c_detail WHERE projectid = compared.projectid)::DOUBLE AS claimed_savings,
    earlier::DOUBLE AS spend_before, later::DOUBLE AS spend_after,
    CASE
        WHEN earlier > 0 AND completed_on - 365 >= (SELECT min(invoice_date) FROM lines)
            AND completed_on + 364 <= (SELECT max(invoice_date) FROM lines)
        THEN (earlier - later)::DOUBLE
    END AS realized_savings
FROM compared
