"""Enrich the supplier master with suppliers and taxonomy from invoices."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dimensions import TAXONOMY, is_populated
from spendloom.functions.nulls import all_not_null
from spendloom.plans.inputs import read_valid_invoice_lines
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.tables import KeyedTable
from spendloom.sources.workspace import materialize, scratch_path


def propose_taxonomy(invoice_lines: DataFrame) -> DataFrame:
    """Return each supplier's most frequent complete taxonomy, breaking ties by the smallest value."""
    complete_lines = invoice_lines.filter(
        all_not_null("supplier_name") & _is_complete()
    )
    counts = complete_lines.groupBy(
        F.col("supplier_name").alias(NAME), *TAXONOMY
    ).count()
    most_frequent = deterministic_max_by(F.struct(*TAXONOMY), by="count")
    return counts.groupBy(NAME).agg(
        *(most_frequent[level].alias(level) for level in TAXONOMY)
    )


def merge_proposals(master: DataFrame, proposals: DataFrame) -> DataFrame:
    """Upsert proposals into the master: new suppliers are ``inserted``, incomplete ones ``updated``, the rest ``kept``."""
    existing = master.select(
        NAME, F.struct(*TAXONOMY).alias("stated"), _is_complete().alias("is_complete")
    )
    joined = existing.join(
        proposals.select(NAME, F.struct(*TAXONOMY).alias("proposed")), NAME, "full"
    )
    keep_existing = F.col("is_complete") | F.col("proposed").isNull()
    taxonomy = F.when(keep_existing, F.col("stated")).otherwise(F.col("proposed"))
    action = (
        F.when(keep_existing, "kept")
        .when(all_not_null("stated"), "updated")
        .otherwise("inserted")
    )
    return joined.select(
        NAME,
        *(taxonomy[level].alias(level) for level in TAXONOMY),
        action.alias("merge_action"),
    )


def supplier_master_merge(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Add missing suppliers and missing taxonomy to a stored copy of the supplier master.

    Each run syncs the copy with the master. Only changed rows are upserted, unless a supplier has to be deleted, which
    requires a full overwrite.
    """
    table = KeyedTable(spark, target or scratch_path(spark, "supplier_master"), [NAME])
    master = read_source(spark, sources, "supplier_master")
    merged = materialize(
        merge_proposals(
            master, propose_taxonomy(read_valid_invoice_lines(spark, sources))
        )
    )
    if not table.exists():
        table.replace(master.withColumn("merge_action", F.lit("kept")))
    if not table.read().join(merged, NAME, "left_anti").isEmpty():
        table.replace(merged)
    elif not (changes := materialize(merged.subtract(table.read()))).isEmpty():
        table.upsert(changes)
    return table.read()


def _is_complete() -> Column:
    return reduce(and_, (is_populated(F.col(level)) for level in TAXONOMY))
