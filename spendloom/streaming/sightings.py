"""Exact streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.nulls import all_not_null
from spendloom.operators.unions import union_by_name


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in its first micro-batch. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation combines them first.
    The aggregate tracks each combination's min and max batch timestamp, which are equal only in its first batch.
    There is no watermark, because a duplicate may arrive months later; state grows with the distinct combinations.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(*columns)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def with_distinct_count(
    stream_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add a row with ``count_col`` = 1 for each new non-null ``value_col`` value per key, and drop ``value_col``.

    This turns an exact distinct count into a sum, which can be added to a stored total. Requires update mode.
    """
    new_values_df = deduplicate_stream(
        stream_df.filter(all_not_null(value_col)), [*keys, value_col]
    )
    return union_by_name(
        [
            stream_df.drop(value_col),
            new_values_df.select(*keys, F.lit(1).alias(count_col)),
        ]
    )
