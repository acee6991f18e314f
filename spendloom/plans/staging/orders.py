"""Staged purchase order lines."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators import pareto
from spendloom.operators.currency import prepare_conversion
from spendloom.plans.staging.frequent import filter_frequent_names
from spendloom.session import run_concurrently
from spendloom.sources.readers import Sources, conform_to_schema, read_sources
from spendloom.sources.tables import publish

SOURCES = ("po_lines", "supplier_aliases", "fx_rates")

# Output schema of the staged table.
SCHEMA = """
    clientid bigint, po_number string, supplier_name_original string, supplier_name_normalized string,
    region string, country string, po_created_date timestamp_ntz, line_currency string,
    value_po double, value_po_converted double, rate_multiplier double, effective_at timestamp_ntz,
    po_date timestamp_ntz, po_count_percentage double"""


def stage_orders(
    po_lines: DataFrame,
    supplier_aliases: DataFrame,
    fx_rates: DataFrame,
    threshold: float = pareto.THRESHOLD,
) -> DataFrame:
    """Filter lines to the most frequent supplier names, add canonical names and convert to USD at month-end rates."""
    normalized_lines, convert_to_usd = run_concurrently(
        po_lines.sparkSession,
        lambda: filter_frequent_names(
            po_lines, supplier_aliases, "po_count_percentage", threshold
        ),
        lambda: prepare_conversion(fx_rates),
    )
    return conform_to_schema(convert_to_usd(normalized_lines), SCHEMA, "po_facts")


def po_facts(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    threshold: float = pareto.THRESHOLD,
) -> DataFrame:
    """Stage order lines for the supplier names covering 90% of all lines, with canonical names and USD values."""
    return publish(
        stage_orders(**read_sources(spark, sources, SOURCES), threshold=threshold),
        target,
        "po_facts",
    )
