"""Required schemas of the source tables, as Spark DDL.

``loaded_at`` is the timestamp of the warehouse load that ingested the row, and is never null. ``supplier_master`` has
one row per name. All other columns are nullable, and all other tables may contain duplicate rows or keys.
"""

SOURCE_SCHEMAS = {
    # One row per invoice line. The amount is a string, and four flags hold the results of upstream quality checks.
    "spend_raw": """
        customer_party_id string, normalized_supplier_name string, total_spend string,
        location_region string, location_country string,
        practice_l1_2022 string, category_l2_2022 string, subcategory_l3_2022 string,
        flag_aid_status string, flag_priority string, flag_removed_clients string, flag_spend_legit string,
        invoice_number string, invoice_date date, loaded_at timestamp_ntz""",
    # One row per delivery of a purchase order line, valued in the line's currency.
    "po_lines": """
        clientid bigint, po_number string, line_number int, supplier_name_original string,
        region string, country string, po_created_date timestamp_ntz, line_currency string,
        value_po decimal(18,2), po_date timestamp_ntz, loaded_at timestamp_ntz""",
    # One row per published exchange rate, in USD per unit.
    "fx_rates": "from_cur string, effdt timestamp_ntz, rate_mult decimal(18,8), loaded_at timestamp_ntz",
    # One row per purchase requisition.
    "pr_header": """
        clientid string, pr_number string, supplier_name_original string, supplier_id string,
        region string, country string, value_pr_usd double, pr_completion_date timestamp_ntz,
        loaded_at timestamp_ntz""",
    # One row per purchase requisition line.
    "pr_detail": """
        clientid string, pr_number string, supplier_name_original string,
        region string, country string, value_pr_usd double, pr_completion_date timestamp_ntz,
        loaded_at timestamp_ntz""",
    # One row per version of a sourcing project.
    "s2c_summary": """
        projectid string, clientid string, project_status string, project_type string,
        region string, country string, practice string, category string, sub_category string,
        total_spend_project_usd decimal(38,9), addressable_spend_usd decimal(38,9), loaded_at timestamp_ntz""",
    # One row per supplier in a sourcing project.
    "s2c_detail": """
        projectid string, orig_supplier_name string, incumbent_status bigint, preferred_status bigint,
        rfp_invite_status bigint, invited_reason string, participated_status bigint, participated_reason string,
        award_status bigint, award_reason string,
        total_awarded_spend_usd decimal(38,9), project_savings_usd decimal(38,9), loaded_at timestamp_ntz""",
    # One row per supplier contact in a sourcing project. There is no key linking a contact to a supplier.
    "s2c_contact": """
        projectid string, supplier_contact_name string, supplier_contact_email string,
        supplier_contact_phone string, supplier_contact_location string, loaded_at timestamp_ntz""",
    # One row per supplier alias, with its canonical name.
    "supplier_aliases": "org_name string, org_name_variation string, loaded_at timestamp_ntz",
    # One row per supplier, with its primary category.
    "supplier_master": "supplier_name_normalized string, practice string, category string, subcategory string",
}
