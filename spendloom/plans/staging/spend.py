"""Staged invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import pareto
from spendloom.plans.inputs import checked_lines
from spendloom.sources.readers import Sources, conform_to_schema, read_sources
from spendloom.sources.tables import publish

SOURCES = ("spend_raw",)

# Output schema of the staged table.
SCHEMA = """
    client_id string, supplier_name_normalized string, spend double, region string, country string,
    practice string, category string, subcategory string, spend_percentage double"""


def stage_spend(spend_raw: DataFrame, threshold: float = pareto.THRESHOLD) -> DataFrame:
    """Return valid invoice lines for suppliers in the top ``threshold`` percent of spend, with each supplier's share.

    Names are cleaned upstream, so aliases are not applied. Duplicate lines and lines with unparseable amounts are kept.
    """
    lines = checked_lines(spend_raw)
    top_suppliers = pareto.apply_pareto_cutoff(
        pareto.weigh_by_amount(lines, "supplier_name", "amount"),
        "supplier_name",
        threshold=threshold,
    )
    facts = pareto.filter_to_top_keys(
        lines, top_suppliers, "supplier_name", "spend_percentage"
    )
    facts = facts.withColumnsRenamed(
        {"supplier_name": "supplier_name_normalized", "amount": "spend"}
    )
    return conform_to_schema(facts, SCHEMA, "spend_facts")


def spend_facts(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    threshold: float = pareto.THRESHOLD,
) -> DataFrame:
    """Stage the invoice lines of the suppliers that make up the top 90% of quality-checked spend."""
    return publish(
        stage_spend(**read_sources(spark, sources, SOURCES), threshold=threshold),
        target,
        "spend_facts",
    )
