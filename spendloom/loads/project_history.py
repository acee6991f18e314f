"""Slowly changing dimension (SCD Type 2) history of each sourcing project's status and spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.nulls import all_not_null
from spendloom.loads.batches import Load, apply_new_loads
from spendloom.operators.joins import lookup
from spendloom.sources.readers import Sources, open_feed
from spendloom.sources.tables import KeyedTable, Table
from spendloom.sources.workspace import scratch_path

# A change in either column starts a new version. If a project has several rows in one hourly load, the one that sorts
# highest by these columns is kept.
TRACKED_COLUMNS = ("total_spend_project_usd", "project_status")


class ProjectHistory:
    """Stores each project's SCD Type 2 ``versions`` and its reported ``states`` at each load time.

    Unchanged states are kept too, because a backdated row can turn the unchanged state that follows it into a change.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.versions = KeyedTable(spark, target, ["projectid"])
        self.states = Table(spark, f"{target}/_states")

    def merge(self, load: Load) -> None:
        """Append the load's states and rebuild the versions of the affected projects. Loads may arrive out of order.

        States are deduplicated to one row per project and load time first, so duplicates don't inflate the window sort.
        """
        updates_df = load.rows.filter(all_not_null("projectid")).select(
            "projectid",
            F.col("loaded_at").alias("valid_from"),
            F.struct(*TRACKED_COLUMNS).alias("state"),
        )
        self.states.append(_deduplicate_states(updates_df), load.label)
        affected_df = lookup(
            self.states.read(),
            updates_df.select("projectid").distinct(),
            ["projectid"],
            "left_semi",
        )

        window = Window.partitionBy("projectid").orderBy("valid_from")
        has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(window))
        changes_df = (
            _deduplicate_states(affected_df)
            .withColumn("differs", has_changed)
            .filter("differs")
        )
        versions_df = changes_df.select(
            "projectid",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            "state.project_status",
            "state.total_spend_project_usd",
        )
        self.versions.upsert(versions_df, load.label)


def project_status_history(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Merge yearly project summary loads into the status and spend history, and return all versions."""
    history = ProjectHistory(spark, target or scratch_path(spark, "project_history"))
    apply_new_loads(
        open_feed(spark, sources, "s2c_summary"),
        history.versions.location,
        history.merge,
    )
    return history.versions.read()


def _deduplicate_states(states: DataFrame) -> DataFrame:
    return states.groupBy("projectid", "valid_from").agg(F.max("state").alias("state"))
