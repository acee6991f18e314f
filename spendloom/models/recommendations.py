"""Recommend new suppliers to each client, based on clients that buy in the same subcategories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dimensions import fill_missing_dimensions
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import top_n_per_group, with_running_sums
from spendloom.operators.repeat import repeat_rows
from spendloom.plans.inputs import parse_invoice_lines
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize

TRAINING_CUTOFF = date(2023, 1, 1)

# Prior weight, in suppliers, for smoothing a client's subcategory distribution towards the average client's.
PRIOR_SUPPLIERS = 100

# Sentinel for the overall market. It can't collide with a real subcategory, since blank subcategories are filled.
ANY_SUBCATEGORY = ""


def recommend_suppliers(lines: DataFrame, size: int) -> DataFrame:
    """Return each client's top ``size`` unused suppliers as ``client_id, position, supplier_name, score``.

    The score is the probability of a random walk from the client to one of its subcategories, then to any client that
    buys in that subcategory, and then to that client's supplier. Within a subcategory, every client therefore ranks
    suppliers the same way, by buyer count. If a client uses n suppliers in a subcategory, its best unused ones are in
    the top n + ``size``, so the cost of the exact result scales with the purchase history, not clients times suppliers.
    """
    purchases = materialize(
        lines.groupBy(
            "client_id", "supplier_name", *fill_missing_dimensions("subcategory")
        ).count()
    )
    suppliers = materialize(_get_primary_subcategories(purchases))
    used_suppliers = purchases.select("client_id", "supplier_name").distinct()
    supplier_markets = suppliers.withColumn(
        "market", F.explode(F.array("trade", F.lit(ANY_SUBCATEGORY)))
    )
    ranked = with_running_sums(
        supplier_markets,
        ["market"],
        [F.desc("buyers"), "supplier_name"],
        {"rank": F.lit(1)},
    )
    affinities = materialize(
        _compute_market_affinities(
            lookup(used_suppliers, supplier_markets, ["supplier_name"], "inner")
        )
    )
    candidate_ranks = materialize(repeat_rows(affinities, F.col("used") + size, "rank"))

    candidates = (
        lookup(candidate_ranks, materialize(ranked), ["market", "rank"], "inner")
        .groupBy("client_id", "supplier_name")
        .agg(F.max(F.col("per_buyer") * F.col("buyers")).alias("score"))
        .join(used_suppliers, ["client_id", "supplier_name"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["client_id"], [F.desc("score"), "supplier_name"], size
    )
    return recommendations.select("client_id", "position", "supplier_name", "score")


def _compute_market_affinities(market_usage: DataFrame) -> DataFrame:
    """Compute the number of suppliers ``used`` and the ``per_buyer`` score weight for each client and market."""
    usage_counts = materialize(
        market_usage.groupBy("client_id", "market").agg(F.count("*").alias("used"))
    )
    overall = usage_counts.filter(F.col("market") == ANY_SUBCATEGORY)
    market_sizes = usage_counts.groupBy("market").agg(
        F.sum("used").alias("market_size")
    )
    client_sizes = overall.select("client_id", F.col("used").alias("client_size"))

    client_affinity = F.when(
        F.col("market") != ANY_SUBCATEGORY, F.col("used") / F.col("market_size")
    ).otherwise(0)
    prior_affinity = PRIOR_SUPPLIERS / overall.agg(F.sum("used")).scalar()
    per_buyer = (client_affinity + prior_affinity) / (
        F.col("client_size") + PRIOR_SUPPLIERS
    )
    with_sizes = lookup(usage_counts, market_sizes, ["market"], "inner").join(
        client_sizes, "client_id"
    )
    return with_sizes.select(
        "client_id", "market", "used", per_buyer.alias("per_buyer")
    )


def _get_primary_subcategories(purchases: DataFrame) -> DataFrame:
    """Return each supplier's subcategory with the most lines (``trade``) and distinct client count (``buyers``)."""
    line_counts = purchases.groupBy("supplier_name", "subcategory").agg(
        F.sum("count").alias("lines")
    )
    primary = line_counts.groupBy("supplier_name").agg(
        deterministic_max_by("subcategory", by="lines").alias("trade")
    )
    buyer_counts = purchases.groupBy("supplier_name").agg(
        F.countDistinct("client_id").alias("buyers")
    )
    return primary.join(buyer_counts, "supplier_name")


def supplier_recommendations(
    spark: SparkSession,
    sources: Sources,
    learn_before: date = TRAINING_CUTOFF,
    size: int = 10,
) -> DataFrame:
    """Recommend ``size`` unused suppliers per client, based on all invoices dated before ``learn_before``."""
    lines = parse_invoice_lines(read_source(spark, sources, "spend_raw"))
    history = lines.filter(
        all_not_null("client_id", "supplier_name")
        & (F.col("invoice_date") < learn_before)
    )
    return recommend_suppliers(history, size)
