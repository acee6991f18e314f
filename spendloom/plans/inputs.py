"""Source DataFrames and transformations shared by multiple jobs."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import nan_to_null, parse_amount
from spendloom.functions.names import ascii_lower
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import normalize_names_once
from spendloom.operators.currency import convert
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Sources, read_source

# Required value of each upstream quality flag for an invoice line to be valid.
PASSING_FLAG_VALUES = {
    "flag_aid_status": "Pass",
    "flag_priority": "Priority",
    "flag_removed_clients": "Retained",
    "flag_spend_legit": "Legitimate",
}

# Maps warehouse invoice columns to the internal names used by the jobs.
INVOICE_COLUMNS = {
    "customer_party_id": "client_id",
    "normalized_supplier_name": "supplier_name",
    "location_region": "region",
    "location_country": "country",
    "practice_l1_2022": "practice",
    "category_l2_2022": "category",
    "subcategory_l3_2022": "subcategory",
}

# Maps each table containing supplier names to its (business source, supplier name column).
NAME_COLUMNS = {
    "spend_raw": ("spend", "normalized_supplier_name"),
    "po_lines": ("po", "supplier_name_original"),
    "pr_header": ("pr", "supplier_name_original"),
    "pr_detail": ("pr", "supplier_name_original"),
    "s2c_detail": ("s2c", "orig_supplier_name"),
}

# Published flag columns indicating whether a supplier appears in each business source.
PRESENCE_FLAGS = {
    "s2c": "is_in_s2c",
    "spend": "is_in_spend",
    "po": "is_in_p2ppo",
    "pr": "is_in_p2ppr",
}


def passes_quality_checks() -> Column:
    """Return whether all four quality flags of an invoice line match their required values. Never null."""
    return reduce(
        and_,
        (
            F.col(flag).eqNullSafe(expected)
            for flag, expected in PASSING_FLAG_VALUES.items()
        ),
    )


def parse_invoice_lines(spend_raw: DataFrame) -> DataFrame:
    """Rename invoice columns to their internal names and parse ``amount``, which is null if parsing fails."""
    return spend_raw.withColumnsRenamed(INVOICE_COLUMNS).withColumn(
        "amount", parse_amount(F.col("total_spend"))
    )


def checked_lines(spend_raw: DataFrame) -> DataFrame:
    """Return the invoice lines that pass the quality checks, parsed with :func:`parse_invoice_lines`."""
    return parse_invoice_lines(spend_raw.filter(passes_quality_checks()))


def read_valid_invoice_lines(spark: SparkSession, sources: Sources) -> DataFrame:
    return checked_lines(read_source(spark, sources, "spend_raw"))


def read_converted_orders(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read all order lines and add their month-end exchange rate and ``value_usd``."""
    return convert(
        read_source(spark, sources, "po_lines"), read_source(spark, sources, "fx_rates")
    )


def union_requisitions(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union headers and lines, setting ``source`` to ``header`` or ``detail`` and replacing NaN amounts with null."""
    rows = union_by_name(
        [
            headers.withColumn("source", F.lit("header")),
            lines.withColumn("source", F.lit("detail")),
        ]
    )
    return rows.withColumn("value_pr_usd", nan_to_null("value_pr_usd"))


def extract_supplier_mentions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, source, supplier_name, loaded_at`` for each input row with a non-null supplier name."""

    def select_mentions(table_name: str) -> DataFrame:
        source, name_column = NAME_COLUMNS[table_name]
        lineage_columns = [
            F.lit(table_name).alias("table_name"),
            F.lit(source).alias("source"),
        ]
        return tables[table_name].select(
            *lineage_columns, F.col(name_column).alias("supplier_name"), "loaded_at"
        )

    return union_by_name(map(select_mentions, tables)).filter(
        all_not_null("supplier_name")
    )


def any_status(status_column: str, value: int = 1) -> Column:
    """Return an aggregate that checks whether any row has ``value`` in a sourcing status column. Never null."""
    return F.bool_or(F.col(status_column).eqNullSafe(value))


def read_project_suppliers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return ``invited``, ``bid``, ``won`` and ``lost`` flags per sourcing project and normalized supplier name."""
    project_suppliers = read_source(spark, sources, "s2c_detail").filter(
        all_not_null("projectid", "orig_supplier_name")
    )
    aliases = read_source(spark, sources, "supplier_aliases")
    return (
        normalize_names_once(
            project_suppliers, aliases, "orig_supplier_name", "supplier_name"
        )
        .groupBy("projectid", "supplier_name")
        .agg(
            any_status("rfp_invite_status").alias("invited"),
            any_status("participated_status").alias("bid"),
            any_status("award_status").alias("won"),
            (any_status("award_status", 0) & ~any_status("award_status")).alias("lost"),
        )
    )


def get_contacts_with_email(s2c_contact: DataFrame) -> DataFrame:
    """Return contacts with a non-blank email address, trimmed and lowercased as ``email``."""
    return s2c_contact.withColumn(
        "email", ascii_lower(F.trim("supplier_contact_email"))
    ).filter(F.col("email") != "")
