"""Full-history archives of sources that purge old rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.functions.dates import month_label
from spendloom.loads.batches import Load, apply_new_loads
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Feed, Sources, open_feed
from spendloom.sources.tables import Table
from spendloom.sources.workspace import scratch_path


class Archive:
    """An append-only archive of every row seen in a source.

    ``rows`` holds each row as many times as its highest count in any one source snapshot. Rows are compared on all
    columns. ``additions`` records how many rows each sync added per load month.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.rows = Table(spark, target)
        self.additions = Table(spark, f"{target}/_additions")

    def sync(self, feed: Feed) -> list[str]:
        """Append all missing rows in a single write and return the labels of the applied loads."""
        return apply_new_loads(feed, self.rows.location, self._add, period=F.lit(0))

    def _add(self, load: Load) -> None:
        self.rows.append(load.rows, load.label)
        self.additions.append(
            _count_per_month(load.rows, "rows_added").withColumn(
                "load", F.lit(load.label)
            ),
            load.label,
        )


def source_archive(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    table: str = "spend_raw",
) -> DataFrame:
    """Archive a source's new rows, including late-arriving and backdated ones, and return monthly row counts.

    The result has one row per archived ``loaded_at`` month, with its source, newly added and archived row counts.
    """
    archive = Archive(spark, target or scratch_path(spark, "archive"))
    feed = open_feed(spark, sources, table)
    is_from_this_sync = F.col("load").isin(archive.sync(feed))
    counts = {
        "rows_in_source": _count_per_month(feed.rows, "rows_in_source"),
        "rows_added": archive.additions.read().filter(is_from_this_sync),
        "rows_archived": _count_per_month(archive.rows.read(), "rows_archived"),
    }
    return (
        union_by_name(counts.values())
        .groupBy("load_month")
        .agg(*(total(name).alias(name) for name in counts))
    )


def _count_per_month(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(month_label(F.col("loaded_at")).alias("load_month")).agg(
        F.count("*").alias(count_col)
    )
