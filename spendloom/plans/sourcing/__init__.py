"""Reports on sourcing projects and their participating suppliers."""
