"""Reports on supplier name normalization, validation and fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.dimensions import TAXONOMY
from spendloom.functions.names import to_match_key, rejection_reason
from spendloom.operators.aliases import alias_pairs, flag_canonical_names, join_aliases
from spendloom.operators.cleaning import clean_names, fill_dimensions
from spendloom.operators.joins import fan_out
from spendloom.operators.similarity import find_similar_pairs
from spendloom.plans.inputs import NAME_COLUMNS, extract_supplier_mentions
from spendloom.sources.readers import Sources, read_source, read_sources
from spendloom.sources.workspace import materialize, materialize_if_large


def normalize_suppliers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Map every raw supplier name in each source to its canonical name(s), flagging whether it has an alias."""
    aliases = read_source(spark, sources, "supplier_aliases")
    raw_name_counts = materialize_if_large(
        extract_supplier_mentions(read_sources(spark, sources, NAME_COLUMNS))
        .groupBy("source", F.col("supplier_name").alias("raw_name"))
        .agg(F.count("*").alias("source_rows"))
    )
    normalized = join_aliases(
        raw_name_counts, alias_pairs(aliases), "raw_name"
    ).withColumns(
        {
            "supplier_name": F.coalesce("org_name", "raw_name"),
            "has_alias": F.col("org_name").isNotNull(),
        }
    )
    flagged = flag_canonical_names(normalized, aliases, "supplier_name")
    return flagged.select(
        "source",
        "raw_name",
        "supplier_name",
        "has_alias",
        "is_normalized",
        "source_rows",
    )


def screen_supplier_names(spark: SparkSession, sources: Sources) -> DataFrame:
    """List the names rejected by the scorecard's name filter, with the rejection reason and affected row count."""
    # Materialize to block predicate pushdown, which would evaluate the regexes on every row instead of every name.
    name_counts = materialize(
        extract_supplier_mentions(read_sources(spark, sources, NAME_COLUMNS))
        .groupBy("supplier_name", "table_name")
        .count()
    )
    return (
        name_counts.withColumn("reason", rejection_reason(F.col("supplier_name")))
        .filter(F.col("reason").isNotNull())
        .groupBy("supplier_name", "reason")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").cast("int").alias("table_count"),
        )
    )


def clean_suppliers(
    spark: SparkSession, sources: Sources, letters_only: bool = True
) -> DataFrame:
    """Clean the supplier master using the scorecard's rules: fill missing dimensions and filter out invalid names."""
    supplier_master = fill_dimensions(
        read_source(spark, sources, "supplier_master"), TAXONOMY
    )
    return clean_names(
        supplier_master, "supplier_name_normalized", letters_only=letters_only
    )


def similar_supplier_names(
    spark: SparkSession, sources: Sources, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of near-duplicate supplier names on purchase orders as candidates for new aliases.

    Names are compared by trigram similarity of their match keys. Every qualifying pair is returned.
    """
    names = (
        read_source(spark, sources, "po_lines")
        .select(F.col("supplier_name_original").alias("name"))
        .distinct()
    )
    names = materialize(
        names.select(to_match_key(F.col("name")).alias("text"), "name")
    ).filter(F.length("text") >= 3)
    match_key_counts = materialize_if_large(names.groupBy("text").count())
    exact_matches = match_key_counts.filter(F.col("count") > 1).select(
        "text", "text", F.lit(1.0)
    )
    pairs = materialize_if_large(
        find_similar_pairs(match_key_counts.select("text"), threshold).union(
            exact_matches
        )
    )
    for side in ("a", "b"):
        pairs = fan_out(
            pairs, names.toDF(f"text_{side}", side), [f"text_{side}"], "inner"
        )
    unique_pairs = pairs.filter(
        (F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs.select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        "similarity",
    )
