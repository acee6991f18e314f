"""Incremental load jobs that maintain stored tables. Each can be interrupted at any point and safely rerun."""
