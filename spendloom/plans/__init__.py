"""Batch jobs, grouped by domain. Each is a function that takes ``(spark, sources)`` and returns its result."""
