"""Savings realization: compare the savings claimed by sourcing projects with clients' invoiced spend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dimensions import is_populated
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.plans.sourcing.opportunities import COMPLETED
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize_with_metrics

MARKET_KEY = ["clientid", "sub_category"]


def savings_realization(
    spark: SparkSession, sources: Sources, period_days: int = 365
) -> DataFrame:
    """Compare each completed project's claimed savings with the drop in the client's spend on its subcategory.

    The completion date is the day the project was first loaded as completed. ``spend_before`` covers the period
    before that date and ``spend_after`` the period starting on it, across all suppliers. ``realized_savings`` is the
    difference, or null if there was no positive prior spend or either period extends beyond the invoice date range.
    """
    subcategory = F.col("sub_category")
    projects = (
        read_source(spark, sources, "s2c_summary")
        .filter(
            (F.col("project_status") == COMPLETED)
            & all_not_null("projectid", "clientid")
        )
        .filter(is_populated(subcategory) & (F.trim(subcategory) != ""))
        .groupBy("projectid", *MARKET_KEY)
        .agg(F.unix_date(F.min("loaded_at").cast("date")).alias("day"))
    )
    lines = read_valid_invoice_lines(spark, sources).filter(
        all_not_null("invoice_date")
    )
    line_spend = lines.selectExpr(
        "client_id AS clientid",
        "subcategory AS sub_category",
        "unix_date(invoice_date) AS day",
        "amount AS spend",
    )
    daily_spend, date_range = materialize_with_metrics(
        _aggregate_daily_spend(line_spend), first=F.min("day"), last=F.max("day")
    )
    claimed_savings = (
        read_source(spark, sources, "s2c_detail")
        .groupBy("projectid")
        .agg(F.max("project_savings_usd").cast("double").alias("claimed_savings"))
    )

    day = F.col("day")
    spend_before = F.col("spend_before")
    spend_after = F.col("spend_after")
    is_covered = (day - period_days >= F.lit(date_range.first)) & (
        day + period_days - 1 <= F.lit(date_range.last)
    )
    project_spend = lookup(
        projects,
        _compute_pre_post_spend(projects, daily_spend, period_days),
        [*MARKET_KEY, "day"],
    )
    return lookup(project_spend, claimed_savings, ["projectid"]).select(
        "projectid",
        *MARKET_KEY,
        F.date_from_unix_date(day).alias("completed_on"),
        "claimed_savings",
        spend_before.cast("double"),
        spend_after.cast("double"),
        F.when(is_covered & (spend_before > 0), spend_before - spend_after)
        .cast("double")
        .alias("realized_savings"),
    )


def _compute_pre_post_spend(
    projects: DataFrame, daily_spend: DataFrame, period_days: int
) -> DataFrame:
    """Compute each market's spend in the periods before and after each project completion date.

    Both are differences of running totals, which avoids a range join between projects and invoices. Each market's
    timeline has one row per day, regardless of the number of invoice lines and projects on that day.
    """
    completions = projects.select(*MARKET_KEY, "day", F.lit(True).alias("has_project"))
    sourced_spend = lookup(
        daily_spend, projects.select(*MARKET_KEY).distinct(), MARKET_KEY, "left_semi"
    )
    timeline = _aggregate_daily_spend(
        union_by_name([sourced_spend, completions]),
        F.bool_or("has_project").alias("has_project"),
    )

    def sum_spend_before(offset_days: int) -> Column:
        window = (
            Window.partitionBy(*MARKET_KEY)
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, offset_days - 1)
        )
        return F.zeroifnull(F.sum("spend").over(window))

    period_cols = {
        "spend_before": sum_spend_before(0) - sum_spend_before(-period_days),
        "spend_after": sum_spend_before(period_days) - sum_spend_before(0),
    }
    return (
        timeline.withColumns(period_cols)
        .filter("has_project")
        .select(*MARKET_KEY, "day", *period_cols)
    )


def _aggregate_daily_spend(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*MARKET_KEY, "day").agg(
        F.sum("spend").alias("spend"), *extra_aggs
    )
