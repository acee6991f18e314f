"""Summary report with one row per supplier across all sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, sum_doubles
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import normalize_names_once
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import read_valid_invoice_lines, read_converted_orders
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize_if_large


def supplier_overview(spark: SparkSession, sources: Sources) -> DataFrame:
    """Sum invoiced, ordered, requested and awarded amounts per supplier, including those outside the 90% cutoffs.

    A measure is null if the supplier does not appear in its source. Each source is pre-aggregated by raw name before
    the alias lookup.
    """
    awarded_amount = F.when(
        F.col("award_status") == 1, F.col("total_awarded_spend_usd")
    )
    requested_total = sum_doubles("value_pr_usd")
    measures: dict[str, tuple[DataFrame, str, Column]] = {
        "invoiced_usd": (
            read_valid_invoice_lines(spark, sources),
            "supplier_name",
            sum_amounts("amount"),
        ),
        "ordered_usd": (
            read_converted_orders(spark, sources),
            "supplier_name_original",
            sum_amounts("value_usd"),
        ),
        "requested_usd": (
            read_source(spark, sources, "pr_header"),
            "supplier_name_original",
            requested_total,
        ),
        "awarded_usd": (
            read_source(spark, sources, "s2c_detail"),
            "orig_supplier_name",
            sum_amounts(awarded_amount),
        ),
    }
    raw_name_totals = union_by_name(
        df.filter(all_not_null(name_col))
        .groupBy(F.col(name_col).alias("supplier_name"))
        .agg(agg_expr.alias(measure))
        for measure, (df, name_col, agg_expr) in measures.items()
    )
    aliases = read_source(spark, sources, "supplier_aliases")
    suppliers = normalize_names_once(
        materialize_if_large(raw_name_totals), aliases, "supplier_name"
    )
    return suppliers.groupBy("supplier_name").agg(
        *(
            F.when(F.count(measure) > 0, sum_doubles(measure)).alias(measure)
            for measure in measures
        ),
        sum((F.count(measure) > 0).cast("int") for measure in measures).alias(
            "source_count"
        ),
    )
