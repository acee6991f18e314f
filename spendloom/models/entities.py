"""Resolve suppliers to one golden record per company. See :mod:`spendloom.models.entity_links` for matching rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import SUPPLIER
from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dimensions import (
    TAXONOMY,
    fill_missing_dimensions,
    is_populated,
)
from spendloom.models.entity_links import (
    build_alias_links,
    collect_identifiers,
    collect_name_variants,
    build_fuzzy_links,
)
from spendloom.operators.graph import connected_components
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import PRESENCE_FLAGS
from spendloom.sources.readers import Sources, read_sources
from spendloom.sources.tables import Table, publish
from spendloom.sources.workspace import materialize, materialize_if_large, scratch_path

SOURCES = (
    "spend_raw",
    "po_lines",
    "pr_header",
    "pr_detail",
    "s2c_detail",
    "s2c_contact",
    "supplier_aliases",
    "supplier_master",
)
ID_LENGTH = 24


def supplier_entity_resolution(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Merge name variants, aliases, payee numbers and contacts from all sources into one record per company.

    Writes two tables under ``target``: ``companies``, which is returned, and ``crosswalk``, which maps every name
    variant to its ``company_id``, or flags it as blank or a placeholder in ``stand_in``. Company ids are stable across
    runs with the same target.
    """
    target = target or scratch_path(spark, "companies")
    tables = read_sources(spark, sources, SOURCES)
    all_variants = collect_name_variants(tables)
    variants = all_variants.filter("stand_in IS NULL")
    placeholders = all_variants.filter("stand_in IS NOT NULL")
    identifiers = materialize(collect_identifiers(tables, variants))
    members = materialize(
        cluster_name_variants(variants, identifiers, tables["supplier_aliases"])
    )

    crosswalk = Table(spark, f"{target}/crosswalk")
    ids = materialize(assign_stable_ids(members, crosswalk))
    members_with_ids = lookup(members, ids, ["company"], "inner")
    crosswalk.replace(
        union_by_name([members_with_ids, placeholders]).select(
            SUPPLIER, "company_id", "stand_in"
        )
    )
    records = ids.join(
        build_company_records(members, identifiers, tables), "company"
    ).drop("company")
    return publish(records, f"{target}/companies", "companies")


def cluster_name_variants(
    variants: DataFrame, identifiers: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add a ``company`` cluster label, valid for this run only, and flag variants ``superseded`` by an alias."""
    alias_links = materialize(build_alias_links(aliases, variants))
    links = alias_links.unionByName(
        build_fuzzy_links(variants, identifiers, alias_links)
    )
    superseded = alias_links.select(
        F.col("source").alias("core"), F.lit(True).alias("superseded")
    ).distinct()
    components = (
        connected_components(links)
        .toDF("core", "company")
        .join(superseded, "core", "left")
    )
    return lookup(variants, materialize_if_large(components), ["core"]).withColumns(
        {
            "company": F.coalesce("company", "core"),
            "superseded": F.col("superseded").isNotNull(),
        }
    )


def assign_stable_ids(members: DataFrame, crosswalk: Table) -> DataFrame:
    """Assign a ``company_id`` to each ``company`` label, reusing ids from the stored crosswalk where possible.

    If a company splits, its id stays with the cluster that has most of its rows. If companies merge, the id with the
    most rows survives. New ids are salted with the crosswalk's version, so that a retired id is never reissued.
    """
    previous = crosswalk.latest()
    hash_input = F.concat_ws(":", F.lit(previous.number if previous else 0), "company")
    new_ids = (
        members.select("company")
        .distinct()
        .withColumn("company_id", F.left(F.sha2(hash_input, 256), F.lit(ID_LENGTH)))
    )
    if previous is None:
        return new_ids

    overlaps = members.join(
        crosswalk.read().filter("company_id IS NOT NULL"), SUPPLIER
    ).groupBy("company_id", "company")
    overlaps = overlaps.agg(F.sum("source_rows").alias("rows"))
    best_clusters = overlaps.groupBy("company_id").agg(
        F.max(F.struct("rows", "company")).alias("heir")
    )
    reused_ids = best_clusters.groupBy("heir.company").agg(
        F.max(F.struct("heir.rows", "company_id")).alias("inherited")
    )
    ids = new_ids.join(reused_ids, "company", "left")
    return ids.select(
        "company", F.coalesce("inherited.company_id", "company_id").alias("company_id")
    )


def build_company_records(
    members: DataFrame, identifiers: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one record per ``company``, taking name and taxonomy from the highest-priority variant that has them."""
    priority = [
        ~F.col("superseded"),
        "is_in_master",
        "is_proper",
        "source_rows",
        SUPPLIER,
    ]
    best_taxonomy = F.max(
        F.when(is_populated(F.col("category")), F.struct(*priority, *TAXONOMY))
    )
    master = tables["supplier_master"].withColumnRenamed(
        "supplier_name_normalized", SUPPLIER
    )
    companies = (
        members.join(master, SUPPLIER, "left")
        .groupBy("company")
        .agg(
            F.max(F.struct(*priority))[SUPPLIER].alias("company_name"),
            *(best_taxonomy[level].alias(level) for level in TAXONOMY),
            F.count("*").alias("spellings"),
            F.sum("source_rows").alias("source_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("is_in_master", *PRESENCE_FLAGS.values())
            ),
        )
        .withColumns(dict(zip(TAXONOMY, fill_missing_dimensions(*TAXONOMY))))
    )

    def most_frequent_identifier(kind: str) -> Column:
        return deterministic_max_by(
            "identifier", by=F.when(F.col("kind") == kind, F.col("uses"))
        )

    identifier_stats = (
        lookup(
            identifiers, members.select("core", "company").distinct(), ["core"], "inner"
        )
        .groupBy("company", "kind", "identifier")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("company")
        .agg(
            F.count_if(F.col("kind") == "payee").alias("payee_numbers"),
            most_frequent_identifier("payee").alias("main_payee_number"),
            F.count_if(F.col("kind") == "contact").alias("contacts"),
            most_frequent_identifier("contact").alias("main_contact"),
        )
    )
    return companies.join(identifier_stats, "company", "left").fillna(
        0, ["payee_numbers", "contacts"]
    )
