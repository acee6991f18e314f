"""Sourcing opportunities ranked by expected savings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import ratio
from spendloom.functions.dimensions import is_populated
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources, read_source

COMPLETED = "Completed"
IN_PROGRESS = "In Progress"


def sourcing_opportunities(spark: SparkSession, sources: Sources) -> DataFrame:
    """Rank each client's subcategories that have no completed or in-progress project by expected savings.

    Expected savings are the client's spend multiplied by the pooled savings rate of all completed projects in the
    subcategory.
    """
    market_key = ["client_id", "subcategory"]
    subcategory = F.col("subcategory")
    projects = read_source(spark, sources, "s2c_summary")
    projects = projects.withColumnsRenamed(
        {"clientid": "client_id", "sub_category": "subcategory"}
    )
    sourced_markets = (
        projects.filter(F.col("project_status").isin(COMPLETED, IN_PROGRESS))
        .select(*market_key)
        .distinct()
    )
    unsourced_spend = (
        read_valid_invoice_lines(spark, sources)
        .filter(
            all_not_null("client_id")
            & is_populated(subcategory)
            & (F.trim(subcategory) != "")
        )
        .groupBy(*market_key)
        .agg(F.sum("amount").cast("double").alias("spend"))
        .filter(F.col("spend") > 0)
        .join(sourced_markets, market_key, "left_anti")
    )
    rates = _compute_achieved_savings_rates(
        projects, read_source(spark, sources, "s2c_detail")
    )
    expected_savings = F.col("spend") * F.col("savings_rate")
    # Window partitions stay small: each client has one row per subcategory, regardless of its invoice line count.
    rank = F.row_number().over(
        Window.partitionBy("client_id").orderBy(
            expected_savings.desc_nulls_last(), subcategory
        )
    )
    return lookup(unsourced_spend, rates, ["subcategory"]).withColumns(
        {
            "benchmark_projects": F.zeroifnull("benchmark_projects"),
            "expected_savings": expected_savings,
            "position": rank,
        }
    )


def _compute_achieved_savings_rates(
    projects: DataFrame, s2c_detail: DataFrame
) -> DataFrame:
    """Compute the pooled savings rate of completed projects per subcategory.

    Projects are excluded if their addressable spend is not positive or their savings exceed it.
    """
    completed = projects.filter(F.col("project_status") == COMPLETED).groupBy(
        "subcategory", "projectid"
    )
    addressable = completed.agg(F.max("addressable_spend_usd").alias("addressable"))
    savings = s2c_detail.groupBy("projectid").agg(
        F.max("project_savings_usd").alias("savings")
    )
    valid_projects = lookup(addressable, savings, ["projectid"], "inner").filter(
        "addressable > 0 AND savings <= addressable"
    )
    return valid_projects.groupBy("subcategory").agg(
        F.count("*").alias("benchmark_projects"),
        ratio(F.sum("savings"), F.sum("addressable")).alias("savings_rate"),
    )
