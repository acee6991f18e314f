"""Staged sourcing projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dimensions import (
    MULTI_COUNTRY_LABEL,
    MULTI_REGION_LABEL,
    collapse_list,
)
from spendloom.operators.aliases import normalize_names
from spendloom.operators.joins import fan_out, prepare_skew_join_all
from spendloom.session import run_concurrently
from spendloom.sources.readers import Sources, conform_to_schema, read_sources
from spendloom.sources.tables import publish

SOURCES = ("s2c_detail", "s2c_summary", "s2c_contact", "supplier_aliases")

# Output schema of the staged table.
SCHEMA = """
    projectid string, clientid string, project_status string, project_type string, region string, country string,
    practice string, category string, sub_category string,
    total_spend_project_usd decimal(38,9), addressable_spend_usd decimal(38,9),
    supplier_name string, incumbent_status bigint, preferred_status bigint,
    rfp_invite_status bigint, invited_reason string, participated_status bigint, participated_reason string,
    award_status bigint, award_reason string, total_awarded_spend_usd decimal(38,9), project_savings_usd decimal(38,9),
    supplier_contact_name string, supplier_contact_email string,
    supplier_contact_phone string, supplier_contact_location string"""


def suppliers_with_projects(
    s2c_detail: DataFrame, s2c_summary: DataFrame, supplier_aliases: DataFrame
) -> DataFrame:
    """Normalize ``supplier_name`` and join each supplier row to every summary row of its project."""
    return fan_out(
        _prepare_suppliers(s2c_detail, supplier_aliases),
        _prepare_projects(s2c_summary),
        ["projectid"],
        null_safe=True,
    )


def stage_sourcing(
    s2c_detail: DataFrame,
    s2c_summary: DataFrame,
    s2c_contact: DataFrame,
    supplier_aliases: DataFrame,
) -> DataFrame:
    """Join each supplier row to its aliases, project summaries and project contacts, with one row per combination.

    No Pareto cutoff or deduplication is applied. Contacts are defined per project, so each supplier is joined to all
    of its project's contacts. The joins on ``projectid`` are null-safe, so null keys match each other.

    A project's row count is the product of its supplier (after the alias join), summary and contact counts. That
    product determines how many tasks the project is split across.
    """
    project_tables = [_prepare_projects(s2c_summary), s2c_contact.drop("loaded_at")]
    suppliers, join_projects = run_concurrently(
        s2c_detail.sparkSession,
        lambda: _prepare_suppliers(s2c_detail, supplier_aliases),
        lambda: prepare_skew_join_all(project_tables, ["projectid"], null_safe=True),
    )
    return conform_to_schema(join_projects(suppliers), SCHEMA, "s2c_facts")


def s2c_facts(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Stage sourcing project suppliers with their canonical names, project details and project contacts."""
    return publish(
        stage_sourcing(**read_sources(spark, sources, SOURCES)), target, "s2c_facts"
    )


def _prepare_suppliers(s2c_detail: DataFrame, supplier_aliases: DataFrame) -> DataFrame:
    suppliers = s2c_detail.drop("loaded_at").withColumnRenamed(
        "orig_supplier_name", "supplier_name"
    )
    return normalize_names(suppliers, supplier_aliases, "supplier_name", sieve=True)


def _prepare_projects(s2c_summary: DataFrame) -> DataFrame:
    return s2c_summary.drop("loaded_at").withColumns(
        {
            "region": collapse_list(F.col("region"), MULTI_REGION_LABEL),
            "country": collapse_list(F.col("country"), MULTI_COUNTRY_LABEL),
        }
    )
