"""Constants for the supplier name columns."""

# Raw name as entered on an order or a requisition.
ORIGINAL_NAME = "supplier_name_original"

# Name variant in the alias table, mapped to the canonical ``org_name``.
NAME_VARIATION = "org_name_variation"

# Used in the supplier master, the staging tables and the scorecard.
NAME = "supplier_name_normalized"

# Used in all other reports.
SUPPLIER = "supplier_name"
