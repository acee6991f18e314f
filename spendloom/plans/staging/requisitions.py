"""Staged purchase requisitions."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import pareto
from spendloom.plans.inputs import union_requisitions
from spendloom.plans.staging.frequent import filter_frequent_names
from spendloom.sources.readers import Sources, conform_to_schema, read_sources
from spendloom.sources.tables import publish

SOURCES = ("pr_header", "pr_detail", "supplier_aliases")

# Output schema of the staged table.
SCHEMA = """
    clientid string, pr_number string, supplier_name_original string, supplier_name_normalized string,
    region string, country string, value_pr_usd double, pr_completion_date timestamp_ntz,
    pr_count_percentage double"""


def stage_requisitions(
    pr_header: DataFrame,
    pr_detail: DataFrame,
    supplier_aliases: DataFrame,
    threshold: float = pareto.THRESHOLD,
) -> DataFrame:
    """Union headers and lines, filter to the most frequent supplier names and add canonical names."""
    requisitions = union_requisitions(pr_header, pr_detail)
    return conform_to_schema(
        filter_frequent_names(
            requisitions, supplier_aliases, "pr_count_percentage", threshold
        ),
        SCHEMA,
        "pr_facts",
    )


def pr_facts(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    threshold: float = pareto.THRESHOLD,
) -> DataFrame:
    """Stage requisition headers and lines for the supplier names covering 90% of all rows, with canonical names."""
    return publish(
        stage_requisitions(
            **read_sources(spark, sources, SOURCES), threshold=threshold
        ),
        target,
        "pr_facts",
    )
