"""Reports on purchase requisitions."""
