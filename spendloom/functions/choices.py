"""Aggregates that deterministically select one value per group."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_max_by(value: Column | str, by: Column | str) -> Column:
    """Aggregate: return ``value`` from the row with the largest numeric ``by``, ignoring rows where ``by`` is null.

    Ties are broken by the smallest value, whereas ``max_by`` is non-deterministic on ties.
    """
    value, by = (
        F.col(column) if isinstance(column, str) else column for column in (value, by)
    )
    return F.min(
        F.when(by.isNotNull(), F.struct((-by).alias("rank"), value.alias("value")))
    )["value"]
