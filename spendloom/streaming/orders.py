"""Streaming jobs for order lines."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.functions.dates import day_interval
from spendloom.functions.dimensions import fill_missing_dimensions
from spendloom.operators.aliases import normalize_names
from spendloom.operators.currency import convert
from spendloom.sources.readers import Sources, read_source
from spendloom.sources.tables import KeyedTable, Table
from spendloom.streaming.job import StreamQuerySpec, StreamJob
from spendloom.streaming.replay import replay
from spendloom.streaming.sightings import deduplicate_stream, with_distinct_count

LATE_AFTER_DAYS = 7


class OrderConversion(StreamJob):
    """Enrich order lines with the normalized supplier name and USD value.

    Aliases and FX rates are reloaded for each micro-batch, so a running job picks up new ones, and each batch's joins
    are planned for the current data sizes.
    """

    feeds = ("po_lines",)

    @cached_property
    def lines(self) -> Table:
        return Table(self.spark, f"{self.target}/lines")

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        return [StreamQuerySpec(feeds["po_lines"], self.lines, self._convert)]

    def _convert(self, batch_df: DataFrame, label: str) -> None:
        aliases_df = read_source(self.spark, self.sources, "supplier_aliases")
        normalized_df = normalize_names(
            batch_df, aliases_df, "supplier_name_original", "supplier_name_normalized"
        )
        converted_df = convert(
            normalized_df, read_source(self.spark, self.sources, "fx_rates")
        ).select(
            "clientid",
            "po_number",
            "line_number",
            "loaded_at",
            "supplier_name_original",
            "supplier_name_normalized",
            "line_currency",
            F.col("value_po").cast("double"),
            "effective_at",
            F.col("rate_multiplier").cast("double"),
            F.col("value_usd").cast("double"),
        )
        self.lines.append(converted_df, label)

    def result(self) -> DataFrame:
        return self.lines.read()


class OrderDeduplication(StreamJob):
    """Deduplicate order lines, however late a duplicate arrives. A line with a changed value is a new record."""

    feeds = ("po_lines",)

    @cached_property
    def deliveries(self) -> Table:
        return Table(self.spark, f"{self.target}/deliveries")

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        lines_df = feeds["po_lines"].drop("loaded_at")
        return [
            StreamQuerySpec(
                deduplicate_stream(lines_df, lines_df.columns),
                self.deliveries,
                self.deliveries.append,
                "update",
            )
        ]

    def result(self) -> DataFrame:
        return self.deliveries.read()


class DailyOrderVolume(StreamJob):
    """Count lines and clients per order day and country in ``volume``; copy late and undated lines to ``set_aside``.

    Lateness is computed from each line's creation and load timestamps. A watermark would make it depend on arrival
    order, and would drop late lines instead of counting them.
    """

    feeds = ("po_lines",)

    @cached_property
    def volume(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/volume", ["order_day", "country"])

    @cached_property
    def set_aside(self) -> Table:
        return Table(self.spark, f"{self.target}/set_aside")

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        lines_df = feeds["po_lines"]
        created_at = F.col("po_created_date")
        is_late = F.col("loaded_at") > created_at + day_interval(LATE_AFTER_DAYS)
        dated_df = lines_df.filter(created_at.isNotNull()).select(
            created_at.cast("date").alias("order_day"),
            *fill_missing_dimensions("country"),
            (~is_late).cast("int").alias("on_time_lines"),
            is_late.cast("int").alias("late_lines"),
            F.when(~is_late, F.col("clientid")).alias("client"),
        )
        reason = F.when(is_late, "late").otherwise("undated")
        late_or_undated_df = lines_df.filter(created_at.isNull() | is_late).withColumn(
            "reason", reason
        )
        increments_df = with_distinct_count(
            dated_df, self.volume.keys, "client", "client_count"
        )
        return [
            StreamQuerySpec(increments_df, self.volume, self._add, "update"),
            StreamQuerySpec(late_or_undated_df, self.set_aside, self.set_aside.append),
        ]

    def _add(self, batch_df: DataFrame, label: str) -> None:
        agg_exprs = [
            total(name).alias(name)
            for name in ("on_time_lines", "late_lines", "client_count")
        ]
        self.volume.accumulate(batch_df, agg_exprs, label)

    def result(self) -> DataFrame:
        return self.volume.read()


def stream_po_conversion(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Enrich streaming order lines with the normalized supplier name and USD value, and append them exactly once."""
    return replay(OrderConversion(spark, sources, target))


def stream_po_dedup(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Deduplicate redelivered order lines, keeping amendments."""
    return replay(OrderDeduplication(spark, sources, target))


def stream_po_daily_volume(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Count streaming order lines per day and country, with a separate count for lines over a week late."""
    return replay(DailyOrderVolume(spark, sources, target))
