"""Pareto analysis of supplier spend: top suppliers and tail spend."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import SUPPLIER
from spendloom.functions.amounts import sum_amounts, ratio, total
from spendloom.functions.dimensions import GEOGRAPHY, TAXONOMY
from spendloom.functions.nulls import all_not_null
from spendloom.operators import pareto
from spendloom.operators.aliases import normalize_names_once
from spendloom.operators.cleaning import fill_dimensions
from spendloom.operators.joins import lookup
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize, materialize_if_large

log = logging.getLogger(__name__)


class TopSpendCounts(NamedTuple):
    used_lines: int
    kept_suppliers: int
    output_rows: int


def pareto_by_amount(
    spark: SparkSession, sources: Sources, threshold: float = pareto.THRESHOLD
) -> DataFrame:
    """Rank all suppliers by spend, with share, cumulative share and a flag for those in the top 90% of spend."""
    weights = pareto.weigh_by_amount(
        read_valid_invoice_lines(spark, sources), SUPPLIER, "amount"
    )
    ranked = _with_total_spend(pareto.rank(weights, SUPPLIER, threshold))
    return ranked.select(
        SUPPLIER, "position", "total_spend", "share", "running_share", "kept"
    )


def category_pareto(
    spark: SparkSession, sources: Sources, threshold: float = pareto.THRESHOLD
) -> DataFrame:
    """Return the suppliers that make up the top 90% of spend within each category and region."""
    market_keys = ["category", "region"]
    lines = fill_dimensions(read_valid_invoice_lines(spark, sources), market_keys)
    top_suppliers = pareto.apply_pareto_cutoff(
        pareto.weigh_by_amount(lines, SUPPLIER, "amount", market_keys),
        SUPPLIER,
        market_keys,
        threshold,
    )
    return _with_total_spend(top_suppliers).select(
        *market_keys, SUPPLIER, "total_spend", "share", "running_share"
    )


def pareto_after_aliases(
    spark: SparkSession, sources: Sources, threshold: float = pareto.THRESHOLD
) -> DataFrame:
    """Apply the 90% spend cutoff after resolving aliases, and report the spend that a cutoff on raw names misses."""
    raw_weights = materialize(
        pareto.weigh_by_amount(
            read_valid_invoice_lines(spark, sources), SUPPLIER, "amount"
        )
    )
    top_raw_names = pareto.apply_pareto_cutoff(
        raw_weights, SUPPLIER, threshold=threshold
    ).select(SUPPLIER, F.lit(True).alias("kept_as_is"))
    name_variants = normalize_names_once(
        raw_weights,
        read_source(spark, sources, "supplier_aliases"),
        SUPPLIER,
        "proper_name",
    )
    canonical_weights = (
        name_variants.join(top_raw_names, SUPPLIER, "left")
        .groupBy(F.col("proper_name").alias(SUPPLIER))
        .agg(
            F.sum("weight").alias("weight"),
            F.count("*").alias("spellings"),
            sum_amounts("weight", where=F.col("kept_as_is").isNull()).alias(
                "missed_spend"
            ),
        )
    )
    top_suppliers = _with_total_spend(
        pareto.apply_pareto_cutoff(canonical_weights, SUPPLIER, threshold=threshold)
    )
    return top_suppliers.select(
        SUPPLIER, "total_spend", "share", "spellings", "missed_spend"
    )


def client_tail_spend(
    spark: SparkSession, sources: Sources, threshold: float = pareto.THRESHOLD
) -> DataFrame:
    """Report each client's spend with suppliers outside the overall top 90%, which staging excludes."""
    client_weights = materialize_if_large(
        pareto.weigh_by_amount(
            read_valid_invoice_lines(spark, sources), SUPPLIER, "amount", ["client_id"]
        )
    )
    core_suppliers = pareto.apply_pareto_cutoff(
        pareto.weigh_by_amount(client_weights, SUPPLIER, "weight"),
        SUPPLIER,
        threshold=threshold,
    )
    is_core = F.col("share").isNotNull()
    is_unnamed = F.col(SUPPLIER).isNull()
    is_tail = ~is_core & ~is_unnamed
    return (
        lookup(
            client_weights.filter(all_not_null("client_id")),
            materialize_if_large(core_suppliers.select(SUPPLIER, "share")),
            [SUPPLIER],
        )
        .groupBy("client_id")
        .agg(
            F.count_if(is_core).alias("core_suppliers"),
            F.count_if(is_tail).alias("tail_suppliers"),
            sum_amounts("weight", is_core).alias("core_spend"),
            sum_amounts("weight", is_tail).alias("tail_spend"),
            sum_amounts("weight", is_unnamed).alias("unnamed_spend"),
            ratio(total("weight", is_tail), total("weight")).alias("tail_share"),
        )
    )


def top_spend_lines(
    lines: DataFrame, threshold: float = pareto.THRESHOLD
) -> tuple[DataFrame, TopSpendCounts]:
    """Return the top suppliers' invoice lines, sorted by name descending, along with line and supplier counts.

    Shares are rounded to whole percentages. Shares of up to 0.5% round to 0, so only suppliers above that can appear.
    """
    suppliers = materialize(
        lines.groupBy(SUPPLIER).agg(
            total("amount").alias("weight"), F.count("*").alias("lines")
        )
    )
    top_suppliers = materialize(
        pareto.apply_pareto_cutoff(suppliers, SUPPLIER, threshold=threshold, digits=0)
    )
    counts = top_suppliers.agg(
        suppliers.agg(total("lines")).scalar(), F.count("*"), total("lines")
    ).first()
    report = pareto.filter_to_top_keys(lines, top_suppliers, SUPPLIER, "share").select(
        "client_id",
        F.col(SUPPLIER).alias("supplier_name_normalized"),
        F.col("amount").cast("double").alias("spend"),
        *GEOGRAPHY,
        *TAXONOMY,
    )
    # The extra sort keys reduce skew: Spark can split a dominant supplier's lines, even identical ones, across tasks.
    sorted_report = report.orderBy(
        F.desc("supplier_name_normalized"), "spend", F.spark_partition_id()
    )
    return sorted_report, TopSpendCounts(*counts)


def top_spend_report(
    spark: SparkSession, sources: Sources, threshold: float = pareto.THRESHOLD
) -> DataFrame:
    """Return the top suppliers' invoice lines using whole-percent shares, and log the line and supplier counts."""
    report, counts = top_spend_lines(
        read_valid_invoice_lines(spark, sources), threshold
    )
    log.info("top spend report: %d lines used, %d suppliers kept, %d rows out", *counts)
    return report


def _with_total_spend(weights: DataFrame) -> DataFrame:
    return weights.withColumn("total_spend", F.col("weight").cast("double"))
