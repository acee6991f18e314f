"""Column-level profiling of source tables before a refresh."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import nan_to_null, total
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Sources, read_sources


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, distinct and blank counts and maximum string length, in a single scan.

    Value counts are aggregated first, so the remaining metrics are evaluated once per distinct value.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.select(
        F.posexplode(F.array(*(_as_text(name, dtype) for name, dtype in df.dtypes)))
    )
    value_counts = unpivoted.toDF("place", "value").groupBy("place", "value").count()
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "place"
    )

    column_name = F.lit(df.columns)[F.col("place").cast("int")]
    value = F.col("value")
    is_string = column_name.isin(string_columns)
    grouped = union_by_name([value_counts, column_positions]).groupBy("place")
    return grouped.agg(
        column_name.alias("column_name"),
        total("count").alias("row_count"),
        total("count", value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.when(is_string, total("count", F.trim(value) == "")).alias("blank_count"),
        F.when(is_string, F.max(F.length(value))).alias("max_length"),
    ).drop("place")


def source_column_profile(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report null, blank and distinct counts and maximum string length for every column of every source."""
    tables = read_sources(spark, sources)
    return union_by_name(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _as_text(column: str, dtype: str) -> Column:
    """Cast a column to string, preserving value equality. NaN becomes null, and adding 0 normalizes -0.0 to 0.0."""
    return (
        nan_to_null(column) + 0.0 if dtype in ("float", "double") else F.col(column)
    ).cast("string")
