"""Data quality checks and audit reports for invoice data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts
from spendloom.functions.dimensions import fill_missing_dimensions
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import with_previous
from spendloom.operators.quantiles import exact_quantiles
from spendloom.operators.sampling import stratified_sample
from spendloom.plans.inputs import (
    PASSING_FLAG_VALUES,
    parse_invoice_lines,
    passes_quality_checks,
    read_valid_invoice_lines,
)
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize, materialize_if_large

FAILURE_COUNTS = {
    "flag_aid_status": "failed_aid",
    "flag_priority": "failed_priority",
    "flag_removed_clients": "failed_removed",
    "flag_spend_legit": "failed_legit",
}


def spend_quality_funnel(spark: SparkSession, sources: Sources) -> DataFrame:
    """Report, per client, how many invoice lines fail each quality flag and how much spend passes all checks."""
    passed = F.col("passed")
    failure_counts = [
        F.count_if(~F.col(flag).eqNullSafe(expected)).alias(FAILURE_COUNTS[flag])
        for flag, expected in PASSING_FLAG_VALUES.items()
    ]
    return (
        parse_invoice_lines(read_source(spark, sources, "spend_raw"))
        .withColumn("passed", passes_quality_checks())
        .groupBy(*fill_missing_dimensions("client_id"))
        .agg(
            F.count("*").alias("line_count"),
            *failure_counts,
            F.count_if(passed).alias("passed_lines"),
            F.count_if(passed & F.col("amount").isNull()).alias("unreadable_lines"),
            sum_amounts("amount", passed).alias("passed_spend"),
            sum_amounts("amount", ~passed).alias("failed_spend"),
        )
    )


def duplicate_invoices(
    spark: SparkSession, sources: Sources, within_days: int = 7
) -> DataFrame:
    """Find likely duplicate invoices: same client, supplier and total, with close dates but different numbers.

    Quality flags are ignored. Lines that were loaded more than once are deduplicated first.
    """
    invoice_keys = ["client_id", "supplier_name", "invoice_number", "invoice_date"]
    invoices = (
        parse_invoice_lines(
            read_source(spark, sources, "spend_raw").drop("loaded_at").distinct()
        )
        .filter(all_not_null(*invoice_keys))
        .groupBy(*invoice_keys)
        .agg(F.sum("amount").alias("invoice_total"))
        .filter(F.col("invoice_total") > 0)
    )
    partition_cols = ["client_id", "supplier_name", "invoice_total"]
    order_cols = ["invoice_date", "invoice_number"]
    invoice_pairs = with_previous(
        invoices, partition_cols, order_cols, "previous", F.struct(*order_cols)
    ).select(
        *invoice_keys,
        F.col("invoice_total").cast("double"),
        F.col("previous.invoice_number").alias("previous_number"),
        F.datediff("invoice_date", "previous.invoice_date").alias("days_apart"),
    )
    return invoice_pairs.filter(
        (F.col("previous_number") != F.col("invoice_number"))
        & (F.col("days_apart") <= within_days)
    )


def spend_amount_outliers(
    spark: SparkSession, sources: Sources, factor: int = 20, min_lines: int = 10
) -> DataFrame:
    """Find invoice lines above ``factor`` times their supplier's exact median amount.

    A single mistyped amount can shift the 90% Pareto cutoff.
    """
    lines = materialize(
        read_valid_invoice_lines(spark, sources)
        .filter(all_not_null("supplier_name") & (F.col("amount") > 0))
        .select("supplier_name", "client_id", "invoice_number", "amount")
    )
    medians = materialize_if_large(
        exact_quantiles(
            lines, ["supplier_name"], "amount", {"median_spend": 0.5}, min_lines
        )
    )
    return (
        lookup(lines, medians, ["supplier_name"], "inner")
        .filter(F.col("amount") > F.col("median_spend") * factor)
        .select(
            "supplier_name",
            "client_id",
            "invoice_number",
            F.col("amount").cast("double").alias("spend"),
            F.col("median_spend").cast("double"),
        )
    )


def spend_audit_sample(
    spark: SparkSession, sources: Sources, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of invoice lines (1% by default), stratified by practice, with sampling weights."""
    lines = read_valid_invoice_lines(spark, sources).select(
        *fill_missing_dimensions("practice"),
        "client_id",
        "supplier_name",
        "invoice_number",
        "total_spend",
        "loaded_at",
    )
    return stratified_sample(lines, "practice", one_in, seed).withColumnRenamed(
        "stratum_rows", "stratum_lines"
    )
