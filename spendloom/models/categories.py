"""Predict a supplier's category from its name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import SUPPLIER
from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dimensions import UNAVAILABLE
from spendloom.functions.names import core_name
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize

# Prefix length for stemming, so that abbreviations such as "Mach." match the full word.
STEM_LENGTH = 4

# Additive smoothing: the pseudocount for each term, distributed over the categories by their priors.
SMOOTHING = 1.0


def classify_names(names: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each of the distinct ``names`` with its ``predicted_category``, using naive Bayes over the name's terms.

    The vocabulary grows with the suppliers, so the model is a table of term weights that is joined, not broadcast.
    A name is scored only against categories in which one of its terms occurred, and falls back to the most frequent
    category if there are none.
    """
    category_counts = labelled.groupBy("category").count()
    priors = materialize(
        category_counts.select(
            "category",
            (F.col("count") / category_counts.agg(F.sum("count")).scalar()).alias(
                "prior"
            ),
        )
    )
    term_counts = (
        labelled.select(_explode_terms(), "category")
        .groupBy("term", "category")
        .count()
    )
    term_weight = F.log1p(F.col("count") / (SMOOTHING * F.col("prior"))).cast(
        "decimal(18,9)"
    )
    weights = materialize(
        lookup(term_counts, priors, ["category"], "inner").withColumn(
            "evidence", term_weight
        )
    )

    scores = (
        lookup(names.select(SUPPLIER, _explode_terms()), weights, ["term"])
        .groupBy(SUPPLIER, "category", "prior")
        .agg((F.log("prior") + F.sum("evidence")).alias("score"))
    )
    default_category = priors.agg(deterministic_max_by("category", by="prior")).scalar()
    predictions = scores.groupBy(SUPPLIER).agg(
        deterministic_max_by("category", by="score").alias("category")
    )
    return predictions.select(
        SUPPLIER,
        F.coalesce("category", default_category, F.lit(UNAVAILABLE)).alias(
            "predicted_category"
        ),
    )


def supplier_category_prediction(spark: SparkSession, sources: Sources) -> DataFrame:
    """Predict a category for each PO supplier unclassified in the master, with its invoice category for comparison."""
    master = read_source(spark, sources, "supplier_master").withColumnRenamed(
        "supplier_name_normalized", SUPPLIER
    )
    labelled = master.filter(_has_known_category())
    po_suppliers = read_source(spark, sources, "po_lines").select(
        F.col("supplier_name_original").alias(SUPPLIER)
    )
    names = po_suppliers.filter(all_not_null(SUPPLIER)).distinct()
    unclassified = materialize(names.join(labelled, SUPPLIER, "left_anti"))
    invoice_categories = (
        read_source(spark, sources, "spend_raw")
        .groupBy(
            F.col("normalized_supplier_name").alias(SUPPLIER),
            F.col("category_l2_2022").alias("category"),
        )
        .count()
        .filter(_has_known_category())
        .groupBy(SUPPLIER)
        .agg(deterministic_max_by("category", by="count").alias("invoice_category"))
    )
    return classify_names(unclassified, labelled).join(
        invoice_categories, SUPPLIER, "left"
    )


def _has_known_category() -> Column:
    return (F.trim("category") != "") & (F.col("category") != UNAVAILABLE)


def _explode_terms() -> Column:
    """Explode the supplier's core name into one row per distinct word or stem."""
    words = F.split(core_name(F.col(SUPPLIER)), " ")
    terms = F.flatten(
        F.transform(
            words, lambda word: F.array(word, F.substring(word, 1, STEM_LENGTH))
        )
    )
    return F.explode(F.array_distinct(terms)).alias("term")
