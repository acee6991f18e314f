WITH staged AS (${sourcing_rows}),
awarded AS (
    SELECT supplier_name_normalized, subcategory, count(DISTINCT projectid) AS awarded_projects_num_s2c
    FROM staged WHERE award_status = 1 GROUP BY ALL
),
invited AS (
    SELECT supplier_name_normalized, subcategory, count(DISTINCT projectid) AS invited_projects_num_s2c
    FROM staged WHERE rfp_invite_status = 1 GROUP BY ALL
)
SELECT *, awarded_projects_num_s2c / nullif(invited_projects_num_s2c, 0) AS awarded_invited_supplier_percentage_s2c
FROM awarded LEFT JOIN invited USING (supplier_name_normalized, subcategory)
