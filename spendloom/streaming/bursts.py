"""Detect split purchases: a client placing several orders with one supplier in quick succession."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from spendloom.functions.dates import day_interval, month_number
from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Sources
from spendloom.sources.tables import KeyedTable, Table, Version
from spendloom.sources.workspace import materialize
from spendloom.streaming.job import StreamQuerySpec, StreamJob
from spendloom.streaming.replay import replay

CLIENT_SUPPLIER_KEY = ["clientid", "supplier_name_original"]


class OrderDays(Table):
    """The dates on which each order has lines, partitioned by ``month`` so that a batch scans only affected months."""

    SCHEMA = "clientid bigint, supplier_name_original string, day date, po_number string, month int"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.hint("rebalance", "month").write.partitionBy("month")

    def _scan(self, *versions: Version) -> DataFrame:
        return union_by_name(
            self.spark.read.schema(self.SCHEMA).parquet(
                f"{self.location}/{version.name}"
            )
            for version in versions
        )


class OrderBursts(StreamJob):
    """Sessionize orders per client and supplier into bursts with a maximum gap of 24 hours.

    Late lines are always included, and may extend a burst or merge two. Session windows would require a watermark
    and would send all lines of a hot key to one task, so the state is kept in two tables instead:
    ``bursts`` holds every burst, including single-order ones, and ``order_days`` holds the dates on which each order
    has lines. A key's lines from the same day always share a burst, so they are pre-aggregated to one row per day.
    """

    feeds = ("po_lines",)

    @cached_property
    def order_days(self) -> OrderDays:
        return OrderDays(self.spark, f"{self.target}/order_days")

    @cached_property
    def bursts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/bursts", CLIENT_SUPPLIER_KEY)

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        required_cols = [*CLIENT_SUPPLIER_KEY, "po_number", "po_created_date"]
        return [
            StreamQuerySpec(
                feeds["po_lines"]
                .filter(all_not_null(*required_cols))
                .select(*required_cols),
                self.bursts,
                self._merge,
            )
        ]

    def _merge(self, batch_df: DataFrame, label: str) -> None:
        created_at = F.col("po_created_date")
        daily_orders_df = materialize(
            batch_df.groupBy(
                *CLIENT_SUPPLIER_KEY, created_at.cast("date").alias("day"), "po_number"
            ).agg(
                F.min(created_at).alias("first_created"),
                F.max(created_at).alias("last_created"),
                F.count("*").alias("line_count"),
            )
        )
        self.order_days.append(
            daily_orders_df.select(
                *CLIENT_SUPPLIER_KEY,
                "day",
                "po_number",
                month_number("day").alias("month"),
            ),
            label,
        )

        intervals_df = (
            daily_orders_df.groupBy(*CLIENT_SUPPLIER_KEY, "day")
            .agg(*_interval_aggregates())
            .drop("day")
        )
        intervals_df = intervals_df.withColumn(
            "order_count", F.lit(None).cast("bigint")
        )
        if self.bursts.exists():
            intervals_df = self.bursts.read(keys_of=intervals_df).unionByName(
                intervals_df
            )
        self.bursts.upsert(
            self._count_orders(materialize(_merge_intervals(intervals_df))), label
        )

    def _count_orders(self, bursts_df: DataFrame) -> DataFrame:
        """Fill null ``order_count`` values with the number of distinct orders in the burst's date range."""
        burst_cols = [
            *CLIENT_SUPPLIER_KEY,
            "first_created",
            "last_created",
            "line_count",
        ]
        burst_day = F.explode(
            F.sequence(
                F.col("first_created").cast("date"), F.col("last_created").cast("date")
            )
        )
        changed_days_df = materialize(
            bursts_df.filter("order_count IS NULL").select(
                *burst_cols, burst_day.alias("day")
            )
        )
        months = [
            month
            for (month,) in changed_days_df.select(month_number("day"))
            .distinct()
            .collect()
        ]
        order_days_df = self.order_days.read().filter(F.col("month").isin(months))
        orders_df = lookup(
            order_days_df, changed_days_df, [*CLIENT_SUPPLIER_KEY, "day"], "inner"
        )
        recounted_df = orders_df.groupBy(*burst_cols).agg(
            F.countDistinct("po_number").alias("order_count")
        )
        return union_by_name(
            [recounted_df, bursts_df.filter(all_not_null("order_count"))]
        )

    def result(self) -> DataFrame:
        multi_order_df = self.bursts.read().filter(F.col("order_count") >= 2)
        return multi_order_df.select(
            *CLIENT_SUPPLIER_KEY,
            "first_created",
            "last_created",
            "order_count",
            "line_count",
        )


def _interval_aggregates() -> list[Column]:
    return [
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.sum("line_count").alias("line_count"),
    ]


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each key's intervals that are at most 24 hours apart. Only unmerged intervals keep their order count."""
    window = Window.partitionBy(*CLIENT_SUPPLIER_KEY).orderBy("first_created")
    prev_max_end = F.max("last_created").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_gap", F.col("first_created") > prev_max_end + day_interval(1)
        )
        .withColumn("burst", F.count_if("after_gap").over(window))
        .groupBy(*CLIENT_SUPPLIER_KEY, "burst")
        .agg(
            *_interval_aggregates(),
            F.when(F.count("*") == 1, F.max("order_count")).alias("order_count"),
        )
        .drop("burst")
    )


def stream_po_bursts(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Detect a client placing several orders with one supplier within hours, a sign of a split purchase."""
    return replay(OrderBursts(spark, sources, target))
