"""Reusable DataFrame operations that keep partitions balanced under heavy key skew."""
