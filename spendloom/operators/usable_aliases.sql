SELECT * FROM supplier_aliases WHERE org_name IS NOT NULL AND org_name_variation IS NOT NULL
