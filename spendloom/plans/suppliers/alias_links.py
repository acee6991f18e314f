"""Graph analysis of the alias table: conflicts, chains and supplier families (connected components)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME_VARIATION
from spendloom.functions.amounts import sum_amounts
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import usable_aliases
from spendloom.operators.graph import connected_components, resolve_chains
from spendloom.operators.joins import lookup
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize, materialize_if_large


def alias_conflicts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find name variants whose aliases are chained or cause join fan-out, and count the affected order lines."""
    aliases = usable_aliases(read_source(spark, sources, "supplier_aliases"))
    pair_counts = materialize_if_large(
        aliases.groupBy(NAME_VARIATION, "org_name").count()
    )
    is_rename = F.col("org_name") != F.col(NAME_VARIATION)
    renamed_variants = (
        pair_counts.filter(is_rename)
        .select(F.col(NAME_VARIATION).alias("org_name"), F.lit(True).alias("goes_on"))
        .distinct()
    )
    conflicts = (
        lookup(pair_counts, renamed_variants, ["org_name"])
        .groupBy(NAME_VARIATION)
        .agg(
            F.sum("count").alias("alias_rows"),
            F.count("*").alias("target_count"),
            F.bool_or(is_rename & all_not_null("goes_on")).alias("is_chained"),
        )
        .filter((F.col("alias_rows") > 1) | F.col("is_chained"))
    )
    order_lines_by_name = read_source(spark, sources, "po_lines").groupBy(
        F.col("supplier_name_original").alias(NAME_VARIATION)
    )
    po_rows = F.zeroifnull("count")
    conflicts_with_counts = conflicts.join(
        order_lines_by_name.count(), NAME_VARIATION, "left"
    )
    extra_rows = po_rows * (F.col("alias_rows") - 1)
    return conflicts_with_counts.select(
        *conflicts.columns, po_rows.alias("po_rows"), extra_rows.alias("extra_po_rows")
    )


def alias_chain_resolution(spark: SparkSession, sources: Sources) -> DataFrame:
    """Resolve each name variant to its final name through renames and acquisitions, flagging chains that hit a cycle."""
    successor_name = F.when(
        F.col("org_name") != F.col(NAME_VARIATION), F.col("org_name")
    )
    aliases = usable_aliases(read_source(spark, sources, "supplier_aliases"))
    successors = aliases.groupBy(F.col(NAME_VARIATION).alias("node")).agg(
        F.min(successor_name).alias("successor")
    )
    return resolve_chains(successors).select(
        F.col("node").alias(NAME_VARIATION),
        F.col("final").alias("final_name"),
        F.col("hops").cast("int"),
        F.col("hops").isNull().alias("ends_in_ring"),
    )


def supplier_families(spark: SparkSession, sources: Sources) -> DataFrame:
    """Assign each name to its family (its connected component in the alias graph), with the family's total spend."""
    edges = (
        read_source(spark, sources, "supplier_aliases")
        .select(
            F.col(NAME_VARIATION).alias("source"), F.col("org_name").alias("target")
        )
        .filter((F.col("source") != "") & (F.col("target") != ""))
    )
    invoice_lines = read_valid_invoice_lines(spark, sources).filter(
        all_not_null("supplier_name")
    )
    spend = invoice_lines.groupBy("supplier_name").agg(F.sum("amount").alias("amount"))
    members = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "supplier_name")
        .join(spend, "supplier_name", "full")
        .withColumn("component", F.coalesce("component", "supplier_name"))
    )
    families = members.groupBy("component").agg(
        F.min("supplier_name").alias("family_name"),
        F.count("*").alias("family_size"),
        sum_amounts("amount").alias("family_spend"),
    )
    return lookup(members, families, ["component"], "inner").drop("component", "amount")
