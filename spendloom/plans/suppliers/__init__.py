"""Reports on supplier names across all sources, and on the alias table that maps them to canonical names."""
