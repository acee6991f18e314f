"""Spend by taxonomy and geography."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import sum_amounts, ratio
from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dimensions import (
    DIMENSIONS,
    GEOGRAPHY,
    TAXONOMY,
    fill_missing_dimensions,
)
from spendloom.functions.nulls import all_not_null
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources

ALL = "ALL"

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"spend_p50": 0.5, "spend_p90": 0.9, "spend_p99": 0.99}


def spend_hierarchy_totals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Roll up spend and line, supplier and client counts for every combination of taxonomy and geography level.

    Lines are pre-aggregated to one row per market and supplier and one per market and client, so only the aggregated
    rows are expanded across the twelve grouping sets.
    """
    entity_cols = ["supplier_name", "client_id"]
    is_supplier_row = F.grouping("client_id") == 1
    pre_aggregated = (
        read_valid_invoice_lines(spark, sources)
        .select(*fill_missing_dimensions(*DIMENSIONS), *entity_cols, "amount")
        .groupingSets(
            [[*DIMENSIONS, entity_col] for entity_col in entity_cols],
            *DIMENSIONS,
            *entity_cols,
        )
        .agg(
            F.when(is_supplier_row, F.count("*")).alias("lines"),
            F.when(is_supplier_row, F.sum("amount")).alias("amount"),
        )
    )
    grouping_sets = [
        [*TAXONOMY[:taxonomy_level], *GEOGRAPHY[:geography_level], *entity_cols]
        for taxonomy_level in range(len(TAXONOMY) + 1)
        for geography_level in range(len(GEOGRAPHY) + 1)
    ]
    rolled_up = pre_aggregated.groupingSets(
        grouping_sets, *DIMENSIONS, *entity_cols
    ).agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    measures = {
        "line_count": F.sum("lines"),
        "spend": sum_amounts("amount"),
        "supplier_count": F.count("supplier_name"),
        "client_count": F.count("client_id"),
    }
    totals = rolled_up.groupBy(*DIMENSIONS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.select(
        sum(F.col(name).isNotNull().cast("int") for name in TAXONOMY).alias(
            "taxonomy_level"
        ),
        sum(F.col(name).isNotNull().cast("int") for name in GEOGRAPHY).alias(
            "geography_level"
        ),
        *(F.coalesce(name, F.lit(ALL)).alias(name) for name in DIMENSIONS),
        *measures,
    )


def market_concentration(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure supplier concentration per subcategory and country.

    ``concentration`` is the Herfindahl index (the sum of squared shares) over suppliers with positive net spend.
    """
    market_keys = ["subcategory", "country"]
    amount = F.col("amount")
    suppliers = (
        read_valid_invoice_lines(spark, sources)
        .filter(all_not_null("supplier_name"))
        .groupBy(*fill_missing_dimensions(*market_keys), "supplier_name")
        .agg(F.sum("amount").alias("amount"))
        .filter(amount > 0)
    )
    spend = sum_amounts(amount)
    herfindahl_index = F.sum(F.pow(amount, 2)) / F.pow(spend, 2)
    return suppliers.groupBy(*market_keys).agg(
        F.count("*").alias("supplier_count"),
        spend.alias("spend"),
        F.least(F.greatest(herfindahl_index, 1 / F.count("*")), F.lit(1.0)).alias(
            "concentration"
        ),
        deterministic_max_by("supplier_name", by=amount).alias("top_supplier"),
        ratio(F.max(amount), spend).alias("top_share"),
    )


def approx_spend_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line amounts per subcategory and region in a single pass."""
    grouped_lines = read_valid_invoice_lines(spark, sources).groupBy(
        *fill_missing_dimensions("subcategory", "region")
    )
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
    return grouped_lines.agg(
        F.count("amount").alias("line_count"), *quantile_cols
    ).filter(F.col("line_count") > 0)
