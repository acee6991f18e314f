"""Join fan-out analysis for the three sourcing tables.

Join cardinality is computed by multiplying per-project row counts. The join itself is never executed, so a skewed
project with many rows in two tables does not cause a row explosion.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, sum_doubles, total
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import usable_aliases
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Sources, read_source, read_sources
from spendloom.sources.workspace import materialize_if_large

ROW_COUNTS = {
    "s2c_summary": "summary_rows",
    "s2c_detail": "detail_rows",
    "s2c_contact": "contact_rows",
}


def s2c_supplier_counts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the rows per supplier name that joining project summaries to suppliers and contacts would produce."""
    projects = _count_rows_per_project(
        read_sources(spark, sources, ["s2c_summary", "s2c_contact"])
    )
    fan_out = (F.col("summary_rows") * _left_join_row_count("contact_rows")).alias(
        "copies"
    )
    project_fan_out = materialize_if_large(
        projects.filter(F.col("summary_rows") > 0).select("projectid", fan_out)
    )
    details = read_source(spark, sources, "s2c_detail").filter(
        all_not_null("projectid", "orig_supplier_name")
    )
    return (
        lookup(details, project_fan_out, ["projectid"], "inner")
        .groupBy(F.col("orig_supplier_name").alias("supplier_name"))
        .agg(F.sum("copies").alias("row_count"))
    )


def s2c_table_shapes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return row and column counts for the three sourcing tables and for the summaries ``joined`` to the other two."""
    tables = read_sources(spark, sources, ROW_COUNTS)
    columns = {name: set(df.columns) - {"loaded_at"} for name, df in tables.items()}
    columns["joined"] = set.union(*columns.values())
    fan_out = F.when(
        all_not_null("projectid"),
        _left_join_row_count("detail_rows") * _left_join_row_count("contact_rows"),
    )
    row_counts = {**ROW_COUNTS, "joined": F.col("summary_rows") * fan_out.otherwise(1)}
    shapes = [
        F.struct(
            F.lit(name).alias("table_name"),
            total(row_counts[name]).alias("row_count"),
            F.lit(len(columns[name])).alias("column_count"),
        )
        for name in row_counts
    ]
    return (
        _count_rows_per_project(tables)
        .agg(F.array(*shapes).alias("shapes"))
        .select(F.inline("shapes"))
    )


def s2c_join_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find projects that have no summary or whose savings are duplicated by fan-out in the staging joins."""
    tables = read_sources(spark, sources, ROW_COUNTS)
    aliases = usable_aliases(read_source(spark, sources, "supplier_aliases"))
    alias_counts = aliases.groupBy(
        F.col("org_name_variation").alias("orig_supplier_name")
    ).count()
    tables["s2c_detail"] = lookup(
        tables["s2c_detail"], alias_counts, ["orig_supplier_name"]
    ).select(
        "projectid",
        F.col("project_savings_usd").alias("savings"),
        _left_join_row_count("count").alias("names"),
    )
    projects = _count_rows_per_project(
        tables,
        total("names").alias("named_rows"),
        sum_amounts("savings").alias("source_savings"),
        sum_doubles(F.col("savings").cast("double") * F.col("names")).alias(
            "named_savings"
        ),
    )
    fan_out = _left_join_row_count("summary_rows") * _left_join_row_count(
        "contact_rows"
    )
    audit = projects.select(
        "projectid",
        *ROW_COUNTS.values(),
        (F.col("named_rows") * fan_out).alias("staged_rows"),
        "source_savings",
        (F.col("named_savings") * fan_out).alias("staged_savings"),
    )
    return audit.filter(
        (F.col("summary_rows") == 0) | (F.col("staged_rows") > F.col("detail_rows"))
    )


def _count_rows_per_project(
    tables: Mapping[str, DataFrame], *extra_aggs: Column
) -> DataFrame:
    """Return one row per project ID, including null, with its row count in each table."""
    tagged = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    counts = [
        F.count_if(F.col("table_name") == name).alias(ROW_COUNTS[name])
        for name in tables
    ]
    return tagged.groupBy("projectid").agg(*counts, *extra_aggs)


def _left_join_row_count(match_count_col: str) -> Column:
    """Return the number of rows a left join produces per input row: its match count, or 1 if unmatched."""
    return F.greatest(match_count_col, F.lit(1))
