SELECT coalesce(nullif(supplier_name_normalized, ''), 'UNKNOWN') AS supplier_name_normalized,
    practice, category, subcategory, region, country, is_normalized, total_spend,
    spend_clients_num::DOUBLE AS spend_clients_num,
    average_spend_per_client_num,
    spend_invoice_num::DOUBLE AS spend_invoice_num,
    number_of_projects_s2c::DOUBLE AS number_of_projects_s2c,
    number_of_clients_projects_exec_s2c::DOUBLE AS number_of_clients_projects_exec_s2c,
    total_spend_s2c, total_addressable_spend_s2c, total_savings_s2c, percentage_savings_s2c,
    average_spend_per_project_s2c, average_addressable_spend_per_project_s2c,
    incumbent_projects_num_s2c::DOUBLE AS incumbent_projects_num_s2c,
    incumbent_awarded_projects_num_s2c::DOUBLE AS incumbent_awarded_projects_num_s2c,
    incumbent_unawarded_projects_num_s2c::DOUBLE AS incumbent_unawarded_projects_num_s2c,
    unincumbent_invited_projects_num_s2c::DOUBLE AS unincumbent_invited_projects_num_s2c,
    unincumbent_projects_num_s2c::DOUBLE AS unincumbent_projects_num_s2c,
    unincumbent_awarded_projects_num_s2c::DOUBLE AS unincumbent_awarded_projects_num_s2c,
    unincumbent_unwarded_projects_num_s2c::DOUBLE AS unincumbent_unwarded_projects_num_s2c,
    incumbent_supplier_spend_percentage_s2c, incumbent_awarded_spend_percentage_s2c,
    incumbent_unawarded_spend_percentage_s2c, unincumbent_supplier_spend_percentage_s2c,
    unincumbent_awarded_spend_percentage_s2c, unincumbent_unawarded_spend_percentage_s2c,
    awarded_invited_supplier_percentage_s2c,
    total_po_num_p2p::DOUBLE AS total_po_num_p2p,
    total_po_client_num_p2p::DOUBLE AS total_po_client_num_p2p,
    average_po_per_client_num_p2p, total_po_value_num_p2p,
    total_pr_num_p2p::DOUBLE AS total_pr_num_p2p,
    total_pr_client_num_p2p::DOUBLE AS total_pr_client_num_p2p,
    average_pr_per_client_num_p2p, total_pr_value_num_p2p, is_in_s2c, is_in_spend, is_in_p2ppo, is_in_p2ppr,
    coalesce(total_savings_s2c > total_addressable_spend_s2c, false) AS is_outlier,
    coalesce(total_spend, 0) + coalesce(total_spend_s2c, 0) + coalesce(total_po_value_num_p2p, 0)
        + if(isfinite(total_pr_value_num_p2p), total_pr_value_num_p2p, 0) AS cumulative_spend,
    is_incumbent_outlier, is_incumbent_awarded_outlier, is_incumbent_unawarded_outlier, is_unincumbent_outlier,
    is_unincumbent_awarded_outlier, is_unincumbent_unawarded_outlier,
    awarded_projects_num_s2c::DOUBLE AS awarded_projects_num_s2c,
    invited_projects_num_s2c::DOUBLE AS invited_projects_num_s2c
FROM (${supplier_spine}) spine
LEFT JOIN (${spend_metrics}) USING (supplier_name_normalized, practice, category, subcategory, region, country)
LEFT JOIN (${s2c_metrics}) USING (supplier_name_normalized, practice, category, subcategory, region, country)
LEFT JOIN (${s2c_cohort_metrics}) USING (supplier_name_normalized, practice, category, subcategory, region, country)
LEFT JOIN (${po_metrics}) USING (supplier_name_normalized, practice, category, subcategory, region, country)
LEFT JOIN (${pr_metrics}) USING (supplier_name_normalized, practice, category, subcategory, region, country)
LEFT JOIN (${award_rate}) USING (supplier_name_normalized, subcategory)
WHERE regexp_full_match(spine.supplier_name_normalized, '[A-Za-z\t-\r\x{85}\p{Z}]*')
    AND NOT regexp_matches(lower(spine.supplier_name_normalized),
        'training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy')
