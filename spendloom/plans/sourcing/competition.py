"""Supplier performance and competition in sourcing projects. Suppliers are identified by canonical name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import ratio
from spendloom.functions.choices import deterministic_max_by
from spendloom.functions.dates import as_event_time
from spendloom.functions.nulls import all_not_null
from spendloom.operators.graph import page_rank
from spendloom.operators.joins import lookup
from spendloom.operators.overlap import (
    count_partners,
    find_cooccurring_pairs,
    top_partners,
)
from spendloom.plans.inputs import get_contacts_with_email, read_project_suppliers
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize, materialize_if_large


def sourcing_funnel(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count each supplier's projects at the invitation, bid and award stages, including suppliers with no wins."""
    was_invited = F.col("invited")
    responded = was_invited & F.col("bid")
    invited_count = F.count_if(was_invited)
    bid_count = F.count_if(responded)
    win_count = F.count_if(responded & F.col("won"))
    return (
        read_project_suppliers(spark, sources)
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("listed"),
            invited_count.alias("invited"),
            bid_count.alias("invited_bid"),
            win_count.alias("invited_bid_won"),
            (F.count_if("won") - win_count).alias("other_wins"),
            ratio(bid_count, invited_count).alias("response_rate"),
            ratio(win_count, bid_count).alias("win_rate"),
        )
    )


def uncontested_awards(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count each winning supplier's awards and how many came from projects with no other bidder."""
    participants = materialize(
        read_project_suppliers(spark, sources).select(
            "projectid", "supplier_name", "bid", "won"
        )
    )
    bidder_counts = participants.groupBy("projectid").agg(
        F.count_if("bid").alias("bidders")
    )
    uncontested_count = F.count_if(F.col("bidders") == F.col("bid").cast("int"))
    return (
        lookup(participants.filter("won"), bidder_counts, ["projectid"], "inner")
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("awards"),
            uncontested_count.alias("uncontested_awards"),
            ratio(uncontested_count, F.count("*")).alias("uncontested_share"),
        )
    )


def supplier_head_to_head(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return head-to-head win counts for supplier pairs that share at least two sourcing projects."""
    participants = materialize(
        read_project_suppliers(spark, sources).select(
            "projectid", "supplier_name", "won"
        )
    )
    return find_cooccurring_pairs(
        participants, "supplier_name", "projectid", "won"
    ).withColumnsRenamed(
        {
            "a": "supplier_a",
            "b": "supplier_b",
            "meetings": "shared_projects",
            "only_a": "a_wins",
            "only_b": "b_wins",
            "both": "both_win",
        }
    )


def supplier_win_rank(spark: SparkSession, sources: Sources) -> DataFrame:
    """Score suppliers with PageRank, using edges from each project's losers to its winners."""
    participants = materialize(
        read_project_suppliers(spark, sources).select(
            "projectid", "supplier_name", "won", "lost"
        )
    )
    winners, losers = (
        participants.filter(outcome).select("projectid", "supplier_name")
        for outcome in ("won", "lost")
    )
    scores = page_rank(losers, winners, "supplier_name", "projectid")
    rival_counts = count_partners(
        winners,
        losers.toDF("projectid", "rival"),
        "supplier_name",
        "rival",
        "projectid",
    )
    ranked = scores.join(rival_counts, "supplier_name", "left")
    return ranked.select(
        "supplier_name", "score", F.zeroifnull("partners").alias("rivals_beaten")
    )


def supplier_contact_directory(
    spark: SparkSession, sources: Sources, size: int = 3
) -> DataFrame:
    """Return the most frequent contact emails on each supplier's projects, with the latest contact name for each."""
    contacts = get_contacts_with_email(read_source(spark, sources, "s2c_contact"))
    project_emails = materialize_if_large(
        contacts.filter(all_not_null("projectid"))
        .select("projectid", "email")
        .distinct()
    )
    participants = materialize(
        read_project_suppliers(spark, sources).select("projectid", "supplier_name")
    )
    top_emails = top_partners(
        participants, project_emails, "supplier_name", "email", "projectid", size
    )

    loaded_at_micros = F.unix_micros(as_event_time(F.col("loaded_at")))
    latest_names = (
        contacts.filter(all_not_null("supplier_contact_name"))
        .groupBy("email")
        .agg(
            deterministic_max_by("supplier_contact_name", by=loaded_at_micros).alias(
                "contact_name"
            )
        )
    )
    return lookup(materialize_if_large(top_emails), latest_names, ["email"]).select(
        "supplier_name",
        "position",
        "email",
        "contact_name",
        F.col("meetings").alias("project_count"),
    )
