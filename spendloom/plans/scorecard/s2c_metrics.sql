SELECT supplier_name_normalized, practice, category, subcategory, region, country,
    count(DISTINCT projectid) AS number_of_projects_s2c,
    count(DISTINCT clientid) AS number_of_clients_projects_exec_s2c,
    coalesce(sum(total_spend_project_usd), 0)::DOUBLE AS total_spend_s2c,
    coalesce(sum(addressable_spend_usd), 0)::DOUBLE AS total_addressable_spend_s2c,
    coalesce(sum(project_savings_usd), 0)::DOUBLE AS total_savings_s2c,
    total_savings_s2c / nullif(total_addressable_spend_s2c, 0) AS percentage_savings_s2c,
    total_spend_s2c / nullif(number_of_projects_s2c, 0) AS average_spend_per_project_s2c,
    total_addressable_spend_s2c / nullif(number_of_projects_s2c, 0) AS average_addressable_spend_per_project_s2c
FROM (${sourcing_rows})
GROUP BY 1, 2, 3, 4, 5, 6
