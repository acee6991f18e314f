"""Project-level savings reports.

A project's savings are repeated on its supplier rows and its summary can have multiple versions, so both tables are
aggregated to one row per project before they are joined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, ratio
from spendloom.functions.dimensions import fill_missing_dimensions
from spendloom.functions.nulls import all_not_null
from spendloom.operators.quantiles import exact_quantiles
from spendloom.plans.inputs import any_status
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize

QUARTILES = {"rate_p25": 0.25, "rate_p50": 0.5, "rate_p75": 0.75}


def incumbent_retention(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count projects per category where incumbents retain, share or lose the award, with savings for each outcome."""
    is_awarded = F.col("award_status") == 1
    is_incumbent = F.col("incumbent_status").eqNullSafe(1)
    incumbent_won = F.count_if(is_awarded & is_incumbent) > 0
    non_incumbent_won = F.count_if(is_awarded & ~is_incumbent) > 0
    outcome = (
        F.when(incumbent_won & non_incumbent_won, "shared")
        .when(incumbent_won, "retained")
        .when(non_incumbent_won & any_status("incumbent_status"), "switched")
    )
    project_outcomes = _read_project_savings(
        spark, sources, outcome.alias("outcome")
    ).filter(all_not_null("outcome"))
    addressable = sum_amounts("addressable_spend_usd")
    savings = sum_amounts("savings_usd")
    return (
        project_outcomes.join(_read_latest_summaries(spark, sources), "projectid")
        .groupBy(*fill_missing_dimensions("category"), "outcome")
        .agg(
            F.count("*").alias("project_count"),
            addressable.alias("addressable_usd"),
            savings.alias("savings_usd"),
            ratio(savings, addressable).alias("savings_ratio"),
        )
    )


def savings_benchmarks(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute exact savings rate quartiles per category and project type, excluding savings above addressable spend."""
    group_cols = ["category", "project_type"]
    savings = F.col("savings_usd")
    addressable = F.col("addressable_spend_usd")
    rates = materialize(
        _read_project_savings(spark, sources)
        .join(_read_latest_summaries(spark, sources), "projectid")
        .filter(savings.isNotNull() & (addressable > 0))
        .select(
            *fill_missing_dimensions(*group_cols),
            F.when(savings <= addressable, ratio(savings, addressable)).alias("rate")
        )
    )
    counts = rates.groupBy(*group_cols).agg(
        F.count("*").alias("project_count"),
        F.count_if(F.col("rate").isNull()).alias("outlier_count"),
    )
    return counts.join(
        exact_quantiles(rates, group_cols, "rate", QUARTILES), group_cols, "left"
    )


def savings_outlier_projects(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find projects whose claimed savings exceed addressable spend. These cause the scorecard's outlier flags."""
    summaries = (
        read_source(spark, sources, "s2c_summary")
        .groupBy("projectid")
        .agg(
            F.max("addressable_spend_usd").alias("addressable_usd"),
            F.count("*").alias("summaries"),
        )
    )
    addressable = F.zeroifnull("addressable_usd")
    cause = (
        F.when(F.col("summaries").isNull(), "no_summary")
        .when(addressable == 0, "no_addressable")
        .otherwise("savings_too_high")
    )
    return (
        _read_project_savings(
            spark,
            sources,
            F.countDistinct("orig_supplier_name").alias("supplier_count"),
        )
        .join(summaries, "projectid", "left")
        .filter(F.col("savings_usd") > addressable)
        .select(
            "projectid",
            "savings_usd",
            "addressable_usd",
            cause.alias("cause"),
            "supplier_count",
        )
    )


def _read_project_savings(
    spark: SparkSession, sources: Sources, *extra_aggs: Column
) -> DataFrame:
    """Return each project's maximum reported ``savings_usd``, plus any ``extra_aggs`` over its supplier rows."""
    details = read_source(spark, sources, "s2c_detail").filter(
        all_not_null("projectid")
    )
    return details.groupBy("projectid").agg(
        F.max("project_savings_usd").alias("savings_usd"), *extra_aggs
    )


def _read_latest_summaries(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each project's latest summary by load time. The other struct fields break ties in order, highest first."""
    latest = F.max(
        F.struct("loaded_at", "addressable_spend_usd", "category", "project_type")
    ).alias("latest")
    return (
        read_source(spark, sources, "s2c_summary")
        .groupBy("projectid")
        .agg(latest)
        .select("projectid", "latest.*")
    )
