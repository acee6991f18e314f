"""The scorecard spine: one row per supplier, taxonomy and geography found in any staging table."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.dimensions import GEOGRAPHY
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import (
    alias_pairs,
    flag_canonical_names,
    normalize_names,
)
from spendloom.operators.cleaning import fill_dimensions
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import PRESENCE_FLAGS
from spendloom.plans.scorecard.keys import (
    KEY,
    prepare_sourcing_keys,
    with_master_taxonomy,
)
from spendloom.plans.staging.facts import derive_all_facts
from spendloom.sources.readers import Sources, read_source


def build_supplier_lists(
    facts: Mapping[str, DataFrame], master: DataFrame
) -> dict[str, DataFrame]:
    """Return supplier names and dimensions per business source. Orders and requisitions use the original name."""

    def build_purchase_keys(purchases: DataFrame) -> DataFrame:
        locations = purchases.select(
            "supplier_name_original", NAME, *GEOGRAPHY
        ).distinct()
        return with_master_taxonomy(locations, master).withColumn(
            NAME, F.col("supplier_name_original")
        )

    return {
        "s2c": prepare_sourcing_keys(facts["s2c_facts"]),
        "spend": facts["spend_facts"],
        "po": build_purchase_keys(facts["po_facts"]),
        "pr": build_purchase_keys(facts["pr_facts"]),
    }


def build_spine(
    supplier_lists: Mapping[str, DataFrame],
    aliases: DataFrame,
    without_repeats: Collection[str] = (),
) -> DataFrame:
    """Return one row per key in any of the ``supplier_lists``, after resolving supplier aliases.

    The flags indicate whether the name is canonical and which sources contain it, regardless of dimensions. To limit
    skew, they are propagated across a supplier's rows only after aggregating to one row per taxonomy and geography.

    Each list is deduplicated before the alias join, unless ``without_repeats`` marks it as already unique.
    """

    def select_source_keys(source: str) -> DataFrame:
        keys = fill_dimensions(
            supplier_lists[source].select(*KEY).filter(all_not_null(NAME))
        )
        return (keys if source in without_repeats else keys.distinct()).withColumn(
            "source", F.lit(source)
        )

    keys = (
        normalize_names(
            union_by_name(map(select_source_keys, supplier_lists)),
            alias_pairs(aliases),
            NAME,
        )
        .groupBy(*KEY)
        .agg(
            *(
                F.bool_or(F.col("source") == source).alias(flag)
                for source, flag in PRESENCE_FLAGS.items()
            )
        )
    )
    presence_cols = [
        F.bool_or(flag).over(Window.partitionBy(NAME)).alias(flag)
        for flag in PRESENCE_FLAGS.values()
    ]
    flagged = flag_canonical_names(
        keys.select(*KEY, *presence_cols), aliases, NAME, partitioned=True
    )
    return flagged.select(*KEY, "is_normalized", *PRESENCE_FLAGS.values())


def supplier_spine(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return every staged supplier, taxonomy and geography key, with canonical-name and source-presence flags."""
    supplier_lists = build_supplier_lists(
        derive_all_facts(spark, sources), read_source(spark, sources, "supplier_master")
    )
    return build_spine(supplier_lists, read_source(spark, sources, "supplier_aliases"))
