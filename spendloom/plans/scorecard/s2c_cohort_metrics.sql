WITH members AS (
    SELECT *, unnest([
        'any',
        CASE WHEN incumbent_status = 1 THEN 'incumbent' END,
        CASE WHEN incumbent_status = 1 AND award_status = 1 THEN 'incumbent won' END,
        CASE WHEN incumbent_status = 1 AND award_status = 0 THEN 'incumbent lost' END,
        CASE WHEN incumbent_status = 0 AND rfp_invite_status = 1 THEN 'challenger invited' END,
        CASE WHEN incumbent_status = 0 THEN 'challenger' END,
        CASE WHEN incumbent_status = 0 AND award_status = 1 THEN 'challenger won' END,
        CASE WHEN incumbent_status = 0 AND award_status = 0 THEN 'challenger lost' END
    ]) AS cohort
    FROM (${sourcing_rows})
),
cohorts AS (
    SELECT supplier_name_normalized, practice, category, subcategory, region, country, cohort,
        count(DISTINCT projectid) AS projects,
        coalesce(sum(project_savings_usd), 0)::DOUBLE / nullif(sum(addressable_spend_usd), 0)::DOUBLE AS rate,
        coalesce(sum(project_savings_usd), 0) > coalesce(sum(addressable_spend_usd), 0) AS outlier
    FROM members
    GROUP BY ALL
)
SELECT supplier_name_normalized, practice, category, subcategory, region, country,
    max(projects) FILTER (cohort = 'incumbent') AS incumbent_projects_num_s2c,
    max(projects) FILTER (cohort = 'incumbent won') AS incumbent_awarded_projects_num_s2c,
    max(projects) FILTER (cohort = 'incumbent lost') AS incumbent_unawarded_projects_num_s2c,
    max(projects) FILTER (cohort = 'challenger invited') AS unincumbent_invited_projects_num_s2c,
    max(projects) FILTER (cohort = 'challenger') AS unincumbent_projects_num_s2c,
    max(projects) FILTER (cohort = 'challenger won') AS unincumbent_awarded_projects_num_s2c,
    max(projects) FILTER (cohort = 'challenger lost') AS unincumbent_unwarded_projects_num_s2c,
    max(rate) FILTER (cohort = 'incumbent') AS incumbent_supplier_spend_percentage_s2c,
    max(rate) FILTER (cohort = 'incumbent won') AS incumbent_awarded_spend_percentage_s2c,
    max(rate) FILTER (cohort = 'incumbent lost') AS incumbent_unawarded_spend_percentage_s2c,
    max(rate) FILTER (cohort = 'challenger') AS unincumbent_supplier_spend_percentage_s2c,
    max(rate) FILTER (cohort = 'challenger won') AS unincumbent_awarded_spend_percentage_s2c,
    max(rate) FILTER (cohort = 'challenger lost') AS unincumbent_unawarded_spend_percentage_s2c,
    max(outlier) FILTER (cohort = 'incumbent') AS is_incumbent_outlier,
    max(outlier) FILTER (cohort = 'incumbent won') AS is_incumbent_awarded_outlier,
    max(outlier) FILTER (cohort = 'incumbent lost') AS is_incumbent_unawarded_outlier,
    max(outlier) FILTER (cohort = 'challenger') AS is_unincumbent_outlier,
    max(outlier) FILTER (cohort = 'challenger won') AS is_unincumbent_awarded_outlier,
    max(outlier) FILTER (cohort = 'challenger lost') AS is_unincumbent_unawarded_outlier
FROM cohorts
GROUP BY ALL
