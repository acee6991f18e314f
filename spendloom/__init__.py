"""Procurement analytics on Apache Spark.

Every job is a function of ``(spark, sources)`` that returns a DataFrame; :mod:`spendloom.jobs` lists them all.
"""

__version__ = "0.3.0"
