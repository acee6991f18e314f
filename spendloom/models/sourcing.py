"""Award and savings rate predictions for sourcing projects, trained on historical projects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import ratio
from spendloom.functions.dates import timestamp_literal
from spendloom.functions.nulls import all_not_null
from spendloom.models.linear import predict_probability, predict_value
from spendloom.operators.joins import lookup
from spendloom.plans.inputs import any_status
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.workspace import materialize

TRAINING_CUTOFF = datetime(2023, 1, 1)

# Bid features that are available before the award is made.
BID_STATUSES = (
    "incumbent_status",
    "preferred_status",
    "rfp_invite_status",
    "participated_status",
)

# Smoothing pseudocount added to both a supplier's actual and expected awards.
PRIOR_AWARDS = 3


def award_prediction(
    spark: SparkSession, sources: Sources, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each bid's win probability and actual outcome for projects first loaded on or after ``learn_before``.

    The features are the bid's statuses, their averages over the project's bids, the number of bids, and the supplier's
    historical wins relative to those expected if every bid were equally likely to win.
    """
    bids = materialize(
        read_source(spark, sources, "s2c_detail")
        .filter(
            all_not_null("projectid", "orig_supplier_name")
            & F.col("award_status").isin(0, 1)
        )
        .groupBy("projectid", "orig_supplier_name")
        .agg(
            F.max("award_status").cast("int").alias("awarded"),
            F.min("loaded_at").alias("loaded_at"),
            *(any_status(status).cast("int").alias(status) for status in BID_STATUSES),
        )
    )
    project_features = {
        "even_chance": 1 / F.count("*"),
        "log_field_size": F.log(F.count("*")),
        **{f"field_{status}": F.avg(status) for status in BID_STATUSES},
    }
    projects = bids.groupBy("projectid").agg(
        (F.min("loaded_at") < timestamp_literal(learn_before)).alias("is_old"),
        *(feature.alias(name) for name, feature in project_features.items()),
    )
    bids = materialize(lookup(bids, projects, ["projectid"], "inner"))
    bids = _with_award_history(bids)

    features = [*BID_STATUSES, *project_features, "track_record"]
    train_df = bids.filter("is_old")
    test_df = bids.filter("NOT is_old")
    predictions = predict_probability(
        train_df, test_df, features, "awarded", "award_probability"
    )
    return predictions.select(
        "projectid", "orig_supplier_name", "awarded", "award_probability"
    )


def _with_award_history(bids: DataFrame) -> DataFrame:
    """Add the smoothed log ratio of a supplier's actual to expected past awards, leave-one-out for training bids."""
    train_by_supplier = bids.filter("is_old").groupBy("orig_supplier_name")
    history = train_by_supplier.agg(
        F.sum("awarded").alias("past_awarded"),
        F.sum("even_chance").alias("past_even_chance"),
    )
    actual, expected = (
        F.zeroifnull(f"past_{name}")
        - F.when(F.col("is_old"), F.col(name)).otherwise(0)
        + PRIOR_AWARDS
        for name in ("awarded", "even_chance")
    )
    return lookup(bids, history, ["orig_supplier_name"]).withColumn(
        "track_record", F.log(actual / expected)
    )


def savings_rate_prediction(
    spark: SparkSession, sources: Sources, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual savings rates for projects first loaded on or after ``learn_before``.

    The features are project type, practice, category and level of competition. Cancelled projects save nothing
    regardless of these, so status is their only feature. Projects with rates outside [-100%, 100%] are excluded.
    """
    attributes = ("project_type", "practice", "category")
    summaries = (
        read_source(spark, sources, "s2c_summary")
        .groupBy("projectid")
        .agg(
            F.max("addressable_spend_usd").alias("addressable"),
            (F.min("loaded_at") < timestamp_literal(learn_before)).alias("is_old"),
            F.max(F.struct("loaded_at", "project_status"))["project_status"].alias(
                "project_status"
            ),
            *(F.max(name).alias(name) for name in attributes),
        )
    )
    competition = (
        read_source(spark, sources, "s2c_detail")
        .groupBy("projectid", "orig_supplier_name")
        .agg(
            F.max("project_savings_usd").alias("savings"),
            any_status("participated_status").alias("bid"),
        )
        .groupBy("projectid")
        .agg(
            F.max("savings").alias("savings"),
            F.log1p(F.count("*")).alias("log_listed"),
            F.log1p(F.count_if("bid")).alias("log_bidders"),
        )
    )
    features = [*attributes, "log_listed", "log_bidders"]
    not_cancelled = ~F.col("project_status").eqNullSafe("Cancelled")
    projects = materialize(
        summaries.join(competition, "projectid")
        .filter((F.col("addressable") > 0) & (F.abs("savings") <= F.col("addressable")))
        .select(
            "projectid",
            "is_old",
            "project_status",
            ratio(F.col("savings"), F.col("addressable")).alias("actual_rate"),
            *(F.when(not_cancelled, F.col(name)).alias(name) for name in features),
        )
    )
    train_df = projects.filter("is_old")
    test_df = projects.filter("NOT is_old")
    predictions = predict_value(
        train_df,
        test_df,
        ["project_status", *features],
        "actual_rate",
        "predicted_rate",
    )
    return predictions.select("projectid", "actual_rate", "predicted_rate")
