"""Supplier scorecard measures, assembly, end-to-end refresh and downstream reports."""
