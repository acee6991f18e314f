"""Streaming jobs for invoice lines."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import NAME
from spendloom.functions.amounts import total
from spendloom.functions.dimensions import DIMENSIONS, fill_missing_dimensions
from spendloom.functions.nulls import all_not_null
from spendloom.plans.inputs import checked_lines
from spendloom.plans.scorecard.keys import KEY
from spendloom.sources.readers import Sources
from spendloom.sources.tables import KeyedTable
from spendloom.streaming.job import StreamQuerySpec, StreamJob
from spendloom.streaming.replay import replay
from spendloom.streaming.sightings import with_distinct_count


class SpendTotals(StreamJob):
    """Aggregate spend, distinct clients and lines by supplier, taxonomy and geography. No Pareto cutoff or aliases apply."""

    feeds = ("spend_raw",)

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/totals", KEY)

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        lines_df = (
            checked_lines(feeds["spend_raw"])
            .filter(all_not_null("supplier_name"))
            .select(
                F.col("supplier_name").alias(NAME),
                *fill_missing_dimensions(*DIMENSIONS),
                "client_id",
                F.col("amount").alias("total_spend"),
                F.lit(1).alias("spend_invoice_num"),
            )
        )
        increments_df = with_distinct_count(
            lines_df, KEY, "client_id", "spend_clients_num"
        )
        return [StreamQuerySpec(increments_df, self.totals, self._add, "update")]

    def _add(self, batch_df: DataFrame, label: str) -> None:
        agg_exprs = [
            total(name).alias(name)
            for name in ("total_spend", "spend_clients_num", "spend_invoice_num")
        ]
        self.totals.accumulate(batch_df, agg_exprs, label)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "total_spend", F.col("total_spend").cast("double")
        )


def stream_spend_metrics(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Maintain running spend, client and line totals per supplier, taxonomy and geography from streaming invoices."""
    return replay(SpendTotals(spark, sources, target))
