"""Scorecard measures for invoices, orders and requisitions.

Distinct counts shuffle on both the key and the counted value after partial aggregation, which spreads a skewed
supplier across all tasks. Each aggregation has at most one distinct count, which avoids row expansion.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.amounts import ratio, sum_doubles, total
from spendloom.functions.dimensions import GEOGRAPHY, fill_missing_dimensions
from spendloom.operators.cleaning import fill_dimensions
from spendloom.operators.distinct import partial_distinct_counts
from spendloom.operators.unions import union_by_name
from spendloom.plans.scorecard.keys import KEY, PURCHASE_KEY, with_master_taxonomy
from spendloom.plans.staging.facts import derive_facts
from spendloom.sources.readers import Sources, read_source

# Staged order and requisition columns required to compute the measures.
ORDER_COLUMNS = [
    *PURCHASE_KEY,
    "clientid",
    "po_number",
    "value_po",
    "value_po_converted",
]
REQUISITION_COLUMNS = [*PURCHASE_KEY, "clientid", "pr_number", "value_pr_usd"]


def aggregate_spend(spend_facts: DataFrame) -> DataFrame:
    """Aggregate spend, client count and line count per key, including duplicate lines and lines with a null amount."""
    total_spend = sum_doubles("spend")
    client_count = F.countDistinct("client_id")
    return (
        fill_dimensions(spend_facts)
        .groupBy(*KEY)
        .agg(
            total_spend.alias("total_spend"),
            client_count.alias("spend_clients_num"),
            ratio(total_spend, client_count).alias("average_spend_per_client_num"),
            F.count("*").alias("spend_invoice_num"),
        )
    )


def aggregate_orders(po_facts: DataFrame, supplier_master: DataFrame) -> DataFrame:
    """Aggregate order count, client count and converted value per key. Unconverted lines use their original value."""
    return _aggregate_documents(
        po_facts, supplier_master, "po", F.coalesce("value_po_converted", "value_po")
    )


def aggregate_requisitions(
    pr_facts: DataFrame, supplier_master: DataFrame
) -> DataFrame:
    """Aggregate requisition count, client count and value per key."""
    return _aggregate_documents(pr_facts, supplier_master, "pr", F.col("value_pr_usd"))


def _aggregate_documents(
    facts: DataFrame, supplier_master: DataFrame, doc_type: str, value: Column
) -> DataFrame:
    """Deduplicate on key, client, document number and value, even across different lines, then aggregate per key."""
    rows = facts.select(
        NAME,
        *fill_missing_dimensions(*GEOGRAPHY),
        "clientid",
        f"{doc_type}_number",
        value.alias("value"),
    )
    partial_client_counts = partial_distinct_counts(
        rows, PURCHASE_KEY, "clientid", "clients"
    )
    document_count = F.countDistinct(f"{doc_type}_number")
    client_count = total("clients")
    measures = (
        union_by_name([rows.distinct(), partial_client_counts])
        .groupBy(*PURCHASE_KEY)
        .agg(
            document_count.alias(f"total_{doc_type}_num_p2p"),
            client_count.alias(f"total_{doc_type}_client_num_p2p"),
            ratio(document_count, client_count).alias(
                f"average_{doc_type}_per_client_num_p2p"
            ),
            sum_doubles("value").alias(f"total_{doc_type}_value_num_p2p"),
        )
    )
    return with_master_taxonomy(measures, supplier_master)


def spend_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return invoice spend, client count and line count per staged supplier, taxonomy and geography."""
    return aggregate_spend(derive_facts(spark, sources, "spend_facts"))


def po_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return deduplicated order count, client count and value per staged supplier, taxonomy and geography."""
    supplier_master = read_source(spark, sources, "supplier_master")
    return aggregate_orders(
        derive_facts(spark, sources, "po_facts", ORDER_COLUMNS), supplier_master
    )


def pr_metrics(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return deduplicated requisition count, client count and value per staged supplier, taxonomy and geography."""
    supplier_master = read_source(spark, sources, "supplier_master")
    return aggregate_requisitions(
        derive_facts(spark, sources, "pr_facts", REQUISITION_COLUMNS), supplier_master
    )
