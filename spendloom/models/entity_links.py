"""Record linkage rules that determine which supplier name variants belong to the same company.

Variants are first grouped by core name, which ignores case, accents, punctuation and legal form. The exception is a
core name shared by several master rows: it is ambiguous, so its variants keep their legal form. Core names are then
linked in two ways, and each connected component is one company:

* Alias links, unless the alias's variant maps to several companies. These also cover renames and acquisitions.
* Fuzzy links, for a core name found in neither the master nor the aliases. It is linked to a similar, higher-ranked
  core name if they share a payee number or a contact, or if it is a typo or short form of exactly one known company.

Payee numbers and contacts only corroborate a match. On their own they would chain unrelated companies together through
shared accounts and placeholder names. A core name gets at most one fuzzy link, so these never merge two known companies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.columns import SUPPLIER
from spendloom.functions.names import (
    BLOCKLIST,
    build_phrase_pattern,
    core_name,
    normalize_words,
)
from spendloom.functions.nulls import all_not_null
from spendloom.operators.aliases import alias_pairs
from spendloom.operators.joins import fan_out, lookup
from spendloom.operators.similarity import find_fuzzy_matches
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import (
    NAME_COLUMNS,
    PRESENCE_FLAGS,
    get_contacts_with_email,
    extract_supplier_mentions,
)
from spendloom.sources.workspace import materialize, materialize_if_large

# Core names of the placeholders that users enter when the supplier is unknown.
PLACEHOLDER_NAMES = (
    "n a",
    "none",
    "unknown",
    "various",
    "one time payee",
    "one time vendor",
)


def collect_name_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per name variant in any source, alias or master row, with its ``core`` and usage statistics.

    ``stand_in`` flags variants that identify no company as ``blank`` or ``placeholder``. Master rows are never flagged.
    """
    aliases = tables["supplier_aliases"]
    unpivoted_names = F.stack(
        F.lit(2),
        F.lit("proper"),
        F.col("org_name"),
        F.lit("variation"),
        F.col("org_name_variation"),
    )
    mentions = union_by_name(
        [
            extract_supplier_mentions({name: tables[name] for name in NAME_COLUMNS}),
            aliases.select(unpivoted_names.alias("source", SUPPLIER)),
            tables["supplier_master"]
            .select(F.lit("master"), "supplier_name_normalized")
            .toDF("source", SUPPLIER),
        ]
    )
    flags = {**PRESENCE_FLAGS, "master": "is_in_master", "proper": "is_proper"}
    variant_stats = mentions.groupBy(SUPPLIER).agg(
        F.count("loaded_at").alias("source_rows"),
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
        *(
            F.bool_or(F.col("source") == source).alias(flag)
            for source, flag in flags.items()
        ),
    )
    core = F.col("core")
    is_placeholder = core.rlike(
        rf"\A(?:{build_phrase_pattern(PLACEHOLDER_NAMES)}\z|{build_phrase_pattern(BLOCKLIST)}s?(?: |\z))"
    )
    placeholder_type = F.when(core.rlike(r"\A[0 ]*\z"), "blank").when(
        is_placeholder, "placeholder"
    )
    variants = variant_stats.filter(all_not_null(SUPPLIER)).withColumn(
        "core", core_name(F.col(SUPPLIER))
    )
    core_or_raw_name = F.when(core != "", core).otherwise(F.col(SUPPLIER))
    variants = materialize(
        variants.withColumns(
            {
                "stand_in": F.when(~F.col("is_in_master"), placeholder_type),
                "core": core_or_raw_name,
            }
        )
    )
    for stricter_key in (normalize_words(F.col(SUPPLIER)), F.col(SUPPLIER)):
        ambiguous_cores = (
            variants.filter("is_in_master").groupBy("core").count().filter("count > 1")
        )
        refined_core = F.when(F.col("count").isNull(), core).otherwise(stricter_key)
        variants = materialize(
            lookup(variants, ambiguous_cores, ["core"])
            .withColumn("core", refined_core)
            .drop("count")
        )
    return variants


def collect_identifiers(
    tables: Mapping[str, DataFrame], variants: DataFrame
) -> DataFrame:
    """Return the payee numbers and contact emails of each core name as ``core, kind, identifier, uses``.

    A contact row references only its project. It is attributed to the supplier in that project whose first word
    matches the first label of the email domain.
    """
    core_names = variants.select(SUPPLIER, "core")
    headers = tables["pr_header"].select(
        F.col("supplier_name_original").alias(SUPPLIER),
        F.trim("supplier_id").alias("identifier"),
    )
    payees = lookup(headers.filter("identifier != ''"), core_names, [SUPPLIER], "inner")

    project_suppliers = tables["s2c_detail"].select(
        "projectid", F.col("orig_supplier_name").alias(SUPPLIER)
    )
    project_cores = (
        lookup(project_suppliers, core_names, [SUPPLIER], "inner")
        .select("projectid", "core")
        .distinct()
    )
    project_cores = project_cores.withColumn("word", F.substring_index("core", " ", 1))
    contacts = get_contacts_with_email(tables["s2c_contact"]).select(
        "projectid",
        F.regexp_extract("email", r"@([^.@]+)", 1).alias("word"),
        F.col("email").alias("identifier"),
    )
    matched_contacts = fan_out(
        materialize_if_large(project_cores),
        contacts.distinct(),
        ["projectid", "word"],
        "inner",
    )

    occurrences = union_by_name(
        df.withColumn("kind", F.lit(kind))
        for kind, df in {"payee": payees, "contact": matched_contacts}.items()
    )
    return occurrences.groupBy("core", "kind", "identifier").agg(
        F.count("*").alias("uses")
    )


def build_alias_links(aliases: DataFrame, variants: DataFrame) -> DataFrame:
    """Link each variant's core name to that of its canonical name, where all its aliases have the same target."""
    pairs = alias_pairs(aliases).filter("org_name != org_name_variation")
    for name_col, endpoint_col in (
        ("org_name_variation", "source"),
        ("org_name", "target"),
    ):
        pairs = lookup(
            pairs,
            variants.select(
                F.col(SUPPLIER).alias(name_col), F.col("core").alias(endpoint_col)
            ),
            [name_col],
            "inner",
        )
    unique_target = F.when(F.min("target") == F.max("target"), F.min("target")).alias(
        "target"
    )
    links = pairs.groupBy("org_name_variation", "source").agg(unique_target)
    return links.filter("source != target").select("source", "target").distinct()


def build_fuzzy_links(
    variants: DataFrame, identifiers: DataFrame, alias_links: DataFrame
) -> DataFrame:
    """Build at most one link per core name that is neither a known company nor the ``source`` of an alias link."""
    rank_key = F.struct(
        F.bool_or(F.col("is_in_master") | F.col("is_proper")).alias("is_known"),
        F.sum("source_rows").alias("rows"),
        "core",
    )
    core_names = materialize(variants.groupBy("core").agg(rank_key.alias("standing")))
    unknown = core_names.filter(~F.col("standing.is_known")).select(
        F.col("core").alias("text")
    )
    unlinked = unknown.join(
        alias_links.select(F.col("source").alias("text")), "text", "left_anti"
    )

    matches = materialize(
        find_fuzzy_matches(unlinked, core_names.select(F.col("core").alias("known")))
    )
    for side in ("text", "known"):
        matches = lookup(
            matches, core_names.toDF(side, f"{side}_standing"), [side], "inner"
        )
    has_same_digits = _extract_digits(F.col("text")) == _extract_digits(F.col("known"))
    is_plausible = (F.col("rule") == "short") | has_same_digits
    matches = materialize(
        matches.filter(
            (F.col("known_standing") > F.col("text_standing")) & is_plausible
        )
    )

    core_identifiers = identifiers.drop("uses")
    shared_identifiers = fan_out(
        matches.select("text", "known"),
        core_identifiers.withColumnRenamed("core", "text"),
        ["text"],
        "inner",
    )
    shared_identifiers = lookup(
        shared_identifiers,
        core_identifiers.withColumnRenamed("core", "known"),
        ["known", "kind", "identifier"],
        "left_semi",
    )
    corroborated = shared_identifiers.select(
        "text", "known", F.lit(True).alias("corroborated")
    ).distinct()

    is_variant_of_known = F.col("known_standing.is_known") & F.col("rule").isin(
        "typo", "short"
    )
    best_corroborated = F.max(F.when(F.col("corroborated"), F.col("known_standing")))[
        "core"
    ]
    unique_known_match = F.when(
        F.count_if(is_variant_of_known) == 1,
        F.max(F.when(is_variant_of_known, F.col("known"))),
    )
    return (
        matches.join(corroborated, ["text", "known"], "left")
        .groupBy(F.col("text").alias("source"))
        .agg(F.coalesce(best_corroborated, unique_known_match).alias("target"))
        .filter(all_not_null("target"))
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")
