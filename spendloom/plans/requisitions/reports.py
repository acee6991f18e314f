"""Requisition reports: supplier ranking, header-to-line reconciliation and requisition-to-order lead time."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_doubles
from spendloom.functions.dates import day_interval, seconds_between
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import with_previous
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import union_requisitions
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize_if_large

ROUNDING_TOLERANCE = Decimal("0.005")


def pr_header_preview(
    spark: SparkSession, sources: Sources, size: int = 100
) -> DataFrame:
    """Return a preview of up to ``size`` requisition headers with all columns."""
    return read_source(spark, sources, "pr_header").limit(size)


def pr_supplier_ranking(
    spark: SparkSession, sources: Sources, counted: str = "pr_number"
) -> DataFrame:
    """List supplier name and payee ID pairs, ranked by the name's count of headers where ``counted`` is not null."""
    payee_counts = materialize_if_large(
        read_source(spark, sources, "pr_header")
        .filter(all_not_null("supplier_name_original"))
        .groupBy(F.col("supplier_name_original").alias("supplier"), "supplier_id")
        .agg(F.count(counted).alias("requisitions"))
    )
    supplier_counts = payee_counts.groupBy("supplier").agg(
        F.sum("requisitions").alias("supplier_pr_count")
    )
    ranking = lookup(
        payee_counts.drop("requisitions"), supplier_counts, ["supplier"], "inner"
    )
    return ranking.orderBy(F.desc("supplier_pr_count"), "supplier", "supplier_id")


def pr_reconciliation(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find requisitions with no header, no lines, duplicate headers, or mismatched header and line totals."""
    is_header = F.col("source") == "header"
    value = F.col("value_pr_usd")
    header_count = F.count_if(is_header)
    line_count = F.count_if(~is_header)
    difference = sum_doubles(F.when(is_header, value).otherwise(-value))
    failure_reason = (
        F.when(header_count == 0, "no_header")
        .when(line_count == 0, "no_lines")
        .when(header_count > 1, "repeated_header")
        .when(F.abs(difference) > ROUNDING_TOLERANCE, "value_differs")
    )
    return (
        union_requisitions(
            read_source(spark, sources, "pr_header"),
            read_source(spark, sources, "pr_detail"),
        )
        .filter(all_not_null("clientid", "pr_number"))
        .groupBy("clientid", "pr_number")
        .agg(
            header_count.alias("header_rows"),
            line_count.alias("line_rows"),
            sum_doubles(value, is_header).alias("header_value"),
            sum_doubles(value, ~is_header).alias("line_value"),
            failure_reason.alias("problem"),
        )
        .filter(all_not_null("problem"))
    )


def pr_to_po_lead_time(
    spark: SparkSession, sources: Sources, within_days: int = 30
) -> DataFrame:
    """Match each completed requisition to the client's next order from that supplier, with the lead time in hours.

    This is a forward as-of join: requisitions and orders are unioned and scanned in reverse chronological order per
    client and supplier. Each requisition matches at most one order.
    """
    partition_key = ["clientid", "supplier_name_original"]
    requisitions = (
        read_source(spark, sources, "pr_header")
        .filter(all_not_null(*partition_key, "pr_number", "pr_completion_date"))
        .select(*partition_key, F.col("pr_completion_date").alias("at"), "pr_number")
        .distinct()
    )
    orders = (
        read_source(spark, sources, "po_lines")
        .filter(all_not_null(*partition_key, "po_number", "po_created_date"))
        .select(*partition_key, F.col("po_created_date").alias("at"), "po_number")
        .distinct()
        .withColumn("clientid", F.col("clientid").cast("string"))
    )
    sort_columns = [F.desc("at"), F.desc_nulls_last("po_number"), "pr_number"]
    order_struct = F.when(all_not_null("po_number"), F.struct("po_number", "at"))
    events = with_previous(
        union_by_name([requisitions, orders]),
        partition_key,
        sort_columns,
        "next",
        order_struct,
    )

    matched_order = F.when(
        F.col("next.at") <= F.col("at") + day_interval(within_days), F.col("next")
    )
    return events.filter(all_not_null("pr_number")).select(
        "clientid",
        "pr_number",
        "supplier_name_original",
        F.col("at").alias("pr_completion_date"),
        matched_order["po_number"].alias("po_number"),
        matched_order["at"].alias("po_created_date"),
        (seconds_between(F.col("at"), matched_order["at"]).cast("double") / 3600).alias(
            "lead_hours"
        ),
    )
