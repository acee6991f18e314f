"""Reports that query, compare and reconcile the scorecard."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.amounts import sum_amounts, ratio, sum_doubles
from spendloom.functions.dates import timestamp_literal
from spendloom.functions.dimensions import DIMENSIONS, fill_missing_dimensions
from spendloom.functions.names import rejection_reason
from spendloom.operators import pareto
from spendloom.operators.ordered import top_n_per_group
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import parse_invoice_lines, passes_quality_checks
from spendloom.plans.scorecard.assembly import (
    get_or_build_scorecard,
    supplier_scorecard,
)
from spendloom.plans.scorecard.keys import KEY
from spendloom.plans.scorecard.spine import build_spine, build_supplier_lists
from spendloom.plans.staging.facts import derive_all_facts
from spendloom.session import map_concurrently
from spendloom.sources.readers import Sources, read_source, read_sources
from spendloom.sources.tables import publish
from spendloom.sources.workspace import materialize, scratch_path

PREVIOUS_REFRESH = datetime(2023, 10, 1)
REVALUATION_TOLERANCE = 0.001


def scorecard_shortlist(
    spark: SparkSession, sources: Sources, size: int = 5
) -> DataFrame:
    """Return the top scorecard suppliers by spend per subcategory and country, with savings ratio and award rate.

    Rows flagged as outliers are excluded because their savings are unreliable.
    """
    market_key = ["subcategory", "country"]
    savings = sum_doubles("total_savings_s2c")
    addressable = sum_doubles("total_addressable_spend_s2c")
    suppliers = (
        get_or_build_scorecard(spark, sources)
        .filter(~F.col("is_outlier"))
        .groupBy(*market_key, NAME)
        .agg(
            sum_doubles("cumulative_spend").alias("spend"),
            ratio(savings, addressable).alias("savings_ratio"),
            F.max("awarded_invited_supplier_percentage_s2c").alias("award_rate"),
        )
    )
    top_suppliers = top_n_per_group(
        suppliers, market_key, [F.round("spend", 6).desc(), NAME], size
    )
    spend = F.col("spend").alias("cumulative_spend")
    return top_suppliers.select(
        *market_key, "position", NAME, spend, "savings_ratio", "award_rate"
    )


def compare_scorecards(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``revalued`` keys, with their cumulative spend in both versions."""
    spend = F.col("cumulative_spend")
    combined = union_by_name(
        [
            old_df.select(*KEY, spend.alias("old_spend")),
            new_df.select(*KEY, spend.alias("new_spend")),
        ]
    )
    old_spend = F.sum("old_spend")
    new_spend = F.sum("new_spend")
    change_type = (
        F.when(old_spend.isNull(), "added")
        .when(new_spend.isNull(), "removed")
        .when(F.abs(new_spend - old_spend) > REVALUATION_TOLERANCE, "revalued")
    )
    comparison = combined.groupBy(*KEY).agg(
        change_type.alias("change_type"),
        old_spend.alias("old_spend"),
        new_spend.alias("new_spend"),
    )
    return comparison.filter(F.col("change_type").isNotNull())


def filter_loaded_before(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> dict[str, DataFrame]:
    """Filter each source to rows loaded before ``cutoff``. Sources without ``loaded_at`` are returned unfiltered."""
    before_cutoff = F.col("loaded_at") < timestamp_literal(cutoff)
    return {
        name: df.filter(before_cutoff) if "loaded_at" in df.columns else df
        for name, df in tables.items()
    }


def scorecard_changes(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    since: datetime = PREVIOUS_REFRESH,
) -> DataFrame:
    """Return the scorecard keys added, removed or revalued by rows loaded at or after ``since``.

    Writes three tables to the ``target`` directory: ``old_scorecard``, ``new_scorecard`` and ``scorecard_changes``.
    """
    target = target or scratch_path(spark, "scorecard_changes")
    source_dfs = read_sources(spark, sources)
    snapshots = {
        "old_scorecard": filter_loaded_before(source_dfs, since),
        "new_scorecard": source_dfs,
    }

    def build_version(version: str) -> DataFrame:
        return supplier_scorecard(spark, snapshots[version], f"{target}/{version}")

    old_df, new_df = map_concurrently(spark, build_version, list(snapshots))
    return publish(
        compare_scorecards(old_df, new_df),
        f"{target}/scorecard_changes",
        "scorecard_changes",
    )


def scorecard_spend_bridge(spark: SparkSession, sources: Sources) -> DataFrame:
    """Break down raw invoice spend per practice by the first matching scorecard exclusion rule, or ``reported``."""
    lines = parse_invoice_lines(
        read_source(spark, sources, "spend_raw")
    ).withColumnRenamed("supplier_name", NAME)
    by_key = lines.groupBy(
        passes_quality_checks().alias("passed"),
        NAME,
        *fill_missing_dimensions(*DIMENSIONS),
    )
    totals = materialize(
        by_key.agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    top_suppliers = pareto.apply_pareto_cutoff(
        pareto.weigh_by_amount(totals.filter("passed"), NAME, "amount"), NAME
    )
    totals = totals.join(materialize(top_suppliers.select(NAME, "share")), NAME, "left")

    facts = derive_all_facts(spark, sources, ["po_facts", "pr_facts", "s2c_facts"])
    facts["spend_facts"] = totals.filter("passed AND share IS NOT NULL")
    supplier_lists = build_supplier_lists(
        facts, read_source(spark, sources, "supplier_master")
    )
    spine = build_spine(
        supplier_lists, read_source(spark, sources, "supplier_aliases")
    ).select(*KEY, F.lit(1).alias("on_spine"))
    outcome = (
        F.when(~F.col("passed"), "failed_flags")
        .when(F.col(NAME).isNull(), "no_supplier")
        .when(F.col("share").isNull(), "below_cut")
        .when(F.col("on_spine").isNull(), "no_spine_row")
        .when(rejection_reason(F.col(NAME)).isNotNull(), "invalid_name")
        .otherwise("reported")
    )
    return (
        totals.join(spine, KEY, "left")
        .groupBy("practice", outcome.alias("outcome"))
        .agg(F.sum("lines").alias("line_count"), sum_amounts("amount").alias("spend"))
    )
