"""Load client CSV extracts into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import parse_amount
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import union_requisitions
from spendloom.sources.extracts import read_extract
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import publish
from spendloom.sources.workspace import materialize, scratch_path

# Requisition extract schemas. Column order matches the CSV files.
HEADER_EXTRACT_SCHEMA = """
    clientid string, pr_number string, supplier_name_original string, supplier_id string,
    region string, country string, value_pr_usd double, pr_completion_date timestamp_ntz"""
LINE_EXTRACT_SCHEMA = """
    pr_completion_date timestamp_ntz, value_pr_usd double, country string, region string,
    supplier_name_original string, pr_number string, clientid string"""


def load_spend_extracts(
    spark: SparkSession, extracts: str, target: str | None = None
) -> DataFrame:
    """Load invoice extracts, quarantining lines whose amount can't be parsed.

    Overwrites the ``loaded`` and ``quarantined`` tables under ``target`` and returns their union with a ``status``
    column. Both keep the raw amount string. The files are parsed once, before either table is written, so an invalid
    header or a malformed line leaves both unchanged.
    """
    target = target or scratch_path(spark, "spend_extracts")
    raw_df = read_extract(spark, extracts, SOURCE_SCHEMAS["spend_raw"])
    parsed_df = materialize(
        raw_df.withColumn("spend", parse_amount(F.col("total_spend")))
    )
    has_invalid_amount = F.col("total_spend").isNotNull() & F.col("spend").isNull()
    return union_by_name(
        publish(parsed_df.filter(condition), f"{target}/{status}", status).withColumn(
            "status", F.lit(status)
        )
        for status, condition in {
            "quarantined": has_invalid_amount,
            "loaded": ~has_invalid_amount,
        }.items()
    )


def load_requisition_extracts(
    spark: SparkSession, headers: str, lines: str, target: str | None = None
) -> DataFrame:
    """Load requisition header and line extracts, which have different schemas, into one table.

    A value that can't be parsed as its column type fails the job and leaves the table at ``target`` unchanged.
    """
    headers_df = read_extract(spark, headers, HEADER_EXTRACT_SCHEMA)
    requisitions_df = union_requisitions(
        headers_df, read_extract(spark, lines, LINE_EXTRACT_SCHEMA)
    )
    return publish(
        requisitions_df.select("source", *headers_df.columns), target, "requisitions"
    )
