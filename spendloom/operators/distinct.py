"""Exact distinct counts as additive partial aggregates.

Spark runs multiple distinct counts in one aggregation by expanding every row once per count before the shuffle.
Partial counts avoid this, as they only need to be summed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spendloom.functions.nulls import all_not_null


def partial_distinct_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return ``keys`` and partial counts that sum to the number of distinct non-null ``value_col`` values per key.

    Integers are packed into bitmaps of 64 consecutive values, so dense ids shuffle 1/64 as many rows. Each bitmap is
    a single word, because Spark's built-in bitmaps take 4 KB per key and most keys have only a few values.
    """
    non_null = df.filter(all_not_null(value_col))
    if not isinstance(df.schema[value_col].dataType, IntegralType):
        return (
            non_null.select(*keys, value_col)
            .distinct()
            .select(*keys, F.lit(1).alias(count_col))
        )
    bitmap = F.bit_or(F.expr(f"shiftleft(1L, int(`{value_col}` & 63))"))
    partial_counts = non_null.groupBy(*keys, F.shiftright(value_col, 6)).agg(
        F.bit_count(bitmap).alias(count_col)
    )
    return partial_counts.select(*keys, count_col)
