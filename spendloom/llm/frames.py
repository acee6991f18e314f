"""Helpers that prevent name collisions between an operator's temporary columns and the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_columns(input_df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols`` alongside it."""
    return input_df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unnest_columns(nested_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns of the ``row`` struct and add ``result_cols``, replacing any with the same name."""
    names = nested_df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in result_cols else name: F.col("row")[name]
        for name in names
    } | result_cols
    return nested_df.select(*(column.alias(name) for name, column in columns.items()))


def row_hash(input_df: DataFrame) -> Column:
    """Hash all input columns for use as a tie-breaker. Spark can hash maps and variants only when cast to strings."""
    needs_string_cast = any(
        marker in type_name
        for _, type_name in input_df.dtypes
        for marker in ("map<", "variant")
    )
    return F.xxhash64(F.struct("*").cast("string") if needs_string_cast else "*")
