"""Suggest canonical names for new name variants, using a model trained on existing aliases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME_VARIATION
from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dates import timestamp_literal
from spendloom.functions.names import core_name, normalize_words
from spendloom.models.linear import predict_probability
from spendloom.operators.aliases import usable_aliases
from spendloom.operators.joins import fan_out, lookup
from spendloom.operators.similarity import find_fuzzy_matches
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize

TRAINING_CUTOFF = datetime(2023, 1, 1)
FEATURES = ("rule", "is_verbatim", "log_rivals", "log_uses", "length_ratio")


def suggest_names(
    variants: DataFrame, training_aliases: DataFrame, canonical_names: DataFrame
) -> DataFrame:
    """Each ``org_name_variation`` in ``spellings`` with its most likely ``suggested_name`` and the ``confidence``.

    ``proper_names`` lists the possible ``org_name`` values, once per use. Spellings and names are reduced to their
    core and matched if the cores are the same or nearly so. The alias rows in ``examples`` then teach how often each
    kind of match is right. A spelling that resembles no name, as after a takeover, gets no suggestion.
    """
    all_variants = union_by_name(
        [
            variants,
            training_aliases.select(NAME_VARIATION, F.lit(True).alias("is_example")),
        ]
    )
    all_variants = all_variants.groupBy(NAME_VARIATION).agg(
        (F.count("is_example") > 0).alias("is_example")
    )
    positive_labels = training_aliases.select(
        NAME_VARIATION,
        F.col("org_name").alias("suggested_name"),
        F.lit(1).alias("is_right"),
    )
    candidates = _generate_candidates(all_variants, canonical_names).join(
        positive_labels.distinct(), [NAME_VARIATION, "suggested_name"], "left"
    )
    candidates = materialize(candidates.fillna({"is_right": 0}))

    scored = predict_probability(
        candidates.filter("is_example"), candidates, FEATURES, "is_right", "confidence"
    )
    best_matches = scored.groupBy(NAME_VARIATION).agg(
        deterministic_max_by("suggested_name", by="confidence").alias("suggested_name"),
        F.max("confidence").alias("confidence"),
    )
    return variants.join(best_matches, NAME_VARIATION, "left")


def _generate_candidates(variants: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """Return one row per variant and similar core name, with its ``suggested_name`` and the match ``FEATURES``."""

    def add_normalized_names(df: DataFrame, name_col: str, core_col: str) -> DataFrame:
        return materialize(
            df.withColumns(
                {
                    core_col: core_name(F.col(name_col)),
                    "words": normalize_words(F.col(name_col)),
                }
            )
        )

    names = add_normalized_names(
        canonical_names.groupBy("org_name").count(), "org_name", "known"
    ).filter("known != ''")
    variants = add_normalized_names(variants, NAME_VARIATION, "text").filter(
        "text != ''"
    )
    most_frequent = deterministic_max_by("org_name", by="count")
    core_names = names.groupBy("known").agg(
        most_frequent.alias("usual_name"), F.log(F.sum("count")).alias("log_uses")
    )
    matches = materialize(
        find_fuzzy_matches(
            variants.select("text").distinct(), core_names.select("known")
        )
    )
    match_counts = matches.groupBy("text").agg(F.log(F.count("*")).alias("log_rivals"))
    match_features = materialize(
        lookup(matches, core_names, ["known"], "inner").join(match_counts, "text")
    )

    # Several names can share a core name, like "Acme Ltd" and "Acme Inc". Prefer an exact match on normalized words.
    names_by_words = names.groupBy("words").agg(most_frequent.alias("same_words"))
    suggested_name = F.coalesce(
        F.when(F.col("rule") == "same", F.col("same_words")), "usual_name"
    )
    lengths = F.length("text"), F.length("known")
    candidates = fan_out(
        lookup(variants, names_by_words, ["words"]), match_features, ["text"], "inner"
    )
    return candidates.withColumns(
        {
            "suggested_name": suggested_name,
            "is_verbatim": suggested_name == F.col(NAME_VARIATION),
            "length_ratio": F.least(*lengths) / F.greatest(*lengths),
        }
    )


def alias_suggestions(
    spark: SparkSession, sources: Sources, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest canonical names for variants first loaded at or after ``learn_before``, using only earlier aliases."""
    aliases = usable_aliases(read_source(spark, sources, "supplier_aliases"))
    training_aliases = aliases.filter(
        F.col("loaded_at") < timestamp_literal(learn_before)
    )
    first_seen = aliases.groupBy(NAME_VARIATION).agg(
        F.min("loaded_at").alias("entered")
    )
    new_variants = first_seen.filter(
        F.col("entered") >= timestamp_literal(learn_before)
    ).select(NAME_VARIATION)
    master_names = read_source(spark, sources, "supplier_master").select(
        "supplier_name_normalized"
    )
    return suggest_names(
        new_variants,
        training_aliases,
        training_aliases.select("org_name").union(master_names),
    )
