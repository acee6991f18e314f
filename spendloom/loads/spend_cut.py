"""Incrementally track the suppliers in the top 90% of spend, without rereading earlier invoice lines."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.columns import SUPPLIER
from spendloom.functions.amounts import total
from spendloom.loads.batches import Load, apply_new_loads
from spendloom.operators import pareto
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import checked_lines
from spendloom.sources.readers import Sources, open_feed
from spendloom.sources.tables import KeyedTable, Table
from spendloom.sources.workspace import materialize, scratch_path

YEAR = "load_year"


class RunningSpendCutoff:
    """Maintains supplier ``totals`` per load year, and a change ``log`` of year-end membership in the Pareto cutoff.

    The log is append-only. A load with late-arriving data for an earlier year appends correcting entries for that year
    and the later ones.
    """

    def __init__(
        self, spark: SparkSession, target: str, threshold: float = pareto.THRESHOLD
    ):
        # Computing the cutoff always reads all totals, so they are stored as one snapshot per load.
        self.totals = KeyedTable(
            spark, f"{target}/totals", [YEAR, SUPPLIER], compact_after=1
        )
        self.log = Table(spark, f"{target}/log")
        self.threshold = threshold

    def merge(self, load: Load) -> None:
        """Merge a load of invoice lines from the year ``load.period`` or later. Loads may arrive out of order.

        The log is written last, so it serves as the commit marker for a load.
        """
        if self.log.has(load.label):
            return
        lines = checked_lines(load.rows).selectExpr(
            f"year(loaded_at) AS {YEAR}", SUPPLIER, "amount AS weight"
        )
        self.totals.accumulate(lines, [total("weight").alias("weight")], load.label)

        running_totals = self._totals_by_year_end(load.period)
        top_suppliers = pareto.apply_pareto_cutoff(
            running_totals, SUPPLIER, [YEAR], self.threshold
        )
        members = top_suppliers.selectExpr(
            YEAR, SUPPLIER, "1 AS member", "bigint(NULL) AS logged"
        )
        logged_changes = (
            [self.log.read().selectExpr(YEAR, SUPPLIER, "move AS logged")]
            if self.log.exists()
            else []
        )
        is_affected = F.col(YEAR) >= load.period
        membership = (
            union_by_name(
                [
                    running_totals,
                    members,
                    *(log.filter(is_affected) for log in logged_changes),
                ]
            )
            .groupBy(YEAR, SUPPLIER)
            .agg(
                F.max("weight").cast("double").alias("total_spend"),
                total("member").alias("member"),
                F.sum("logged").alias("logged"),
            )
        )
        # A year's entries must sum to +1 for a supplier that enters in that year, and to -1 for one that leaves.
        was_member = F.lag("member", default=0).over(
            Window.partitionBy(SUPPLIER).orderBy(YEAR)
        )
        deltas = membership.withColumn(
            "move", F.col("member") - was_member - F.zeroifnull("logged")
        )
        # A supplier that already has an entry for the year is logged again to record its updated total.
        entries = (
            deltas.filter(is_affected)
            .filter("move != 0 OR logged IS NOT NULL")
            .drop("member", "logged")
        )
        self.log.append(entries.withColumn("load", F.lit(load.label)), load.label)

    def _totals_by_year_end(self, first_year: int) -> DataFrame:
        """Return year-end running totals for years with data: from ``first_year`` on, plus the last one before it."""
        totals = self.totals.read()
        years = sorted(year for (year,) in totals.select(YEAR).distinct().collect())
        year_ends = F.lit(years[max(bisect_left(years, first_year) - 1, 0) :]).cast(
            "array<int>"
        )
        exploded = totals.withColumn("year_end", F.explode(year_ends)).filter(
            F.col(YEAR) <= F.col("year_end")
        )
        by_year_end = exploded.withColumn(YEAR, F.col("year_end"))
        return materialize(
            pareto.weigh_by_amount(by_year_end, SUPPLIER, "weight", [YEAR])
        )

    def yearly_changes(self) -> DataFrame:
        """Return the suppliers that ``entered`` or ``left`` between consecutive year ends, netted across all loads."""
        net_change = F.sum("move")
        changes = (
            self.log.read()
            .groupBy(YEAR, SUPPLIER)
            .agg(
                F.when(net_change > 0, "entered")
                .when(net_change < 0, "left")
                .alias("change_type"),
                F.max_by("total_spend", "load").alias("total_spend"),
            )
        )
        return changes.filter(F.col("change_type").isNotNull())


def spend_cut_incremental(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    threshold: float = pareto.THRESHOLD,
) -> DataFrame:
    """Update stored supplier totals year by year, and log which suppliers enter or leave the top 90% of spend."""
    target = target or scratch_path(spark, "spend_cut")
    cutoff = RunningSpendCutoff(spark, target, threshold)
    apply_new_loads(open_feed(spark, sources, "spend_raw"), target, cutoff.merge)
    return cutoff.yearly_changes()
