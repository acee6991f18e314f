"""Reports on invoice lines. Unless documented otherwise, jobs use only lines that pass the data quality checks."""
