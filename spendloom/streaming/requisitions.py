"""Streaming jobs for requisition headers and lines."""

import logging
import math
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.columns import ORIGINAL_NAME
from spendloom.functions.amounts import nan_to_null
from spendloom.functions.dates import as_event_time, day_interval, timestamp_literal
from spendloom.functions.nulls import all_not_null
from spendloom.operators import pareto
from spendloom.operators.joins import fan_out, lookup
from spendloom.operators.unions import union_by_name
from spendloom.plans.inputs import union_requisitions
from spendloom.sources.files import Folder
from spendloom.sources.readers import Sources
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import KeyedTable, Table
from spendloom.sources.workspace import materialize
from spendloom.streaming.job import StreamQuerySpec, StreamJob
from spendloom.streaming.replay import replay

log = logging.getLogger(__name__)

MATCH_WINDOW_DAYS = 7
MAX_OUT_OF_ORDER_HOURS = 24

REQUISITION_KEY = ["clientid", "pr_number"]


class LineMatching(StreamJob):
    """Join each requisition line to every matching header loaded within a week before or after it.

    This is a stream-stream join on load time, whose watermarks evict a buffered row once it can no longer match.
    The feeds may be out of order by up to ``disorder_hours``. A row that arrives later than that may miss its matches
    in the join. It is recorded in ``set_aside``, and its missing pairs are backfilled from the files already processed.
    """

    feeds = ("pr_header", "pr_detail")

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        target: str | None = None,
        disorder_hours: int = MAX_OUT_OF_ORDER_HOURS,
    ):
        super().__init__(spark, sources, target)
        self.disorder_hours = disorder_hours
        self.pairs, self.set_aside = Table(spark, f"{self.target}/pairs"), Table(
            spark, f"{self.target}/set_aside"
        )
        # The latest load time in each processed file, and the late rows that may still get more matches.
        self._progress, self._unsettled = (
            Table(spark, f"{self.target}/{name}") for name in ("progress", "unsettled")
        )

    @cached_property
    def lanes(self) -> int:
        """Number of salt buckets. Lines are salted and headers replicated to split a skewed requisition across tasks.

        The square root of the state partition count balances parallelism against header replication. The join state
        depends on this value, so it is persisted under the target on the first start.
        """
        target_dir = Folder(self.spark, self.target)
        num_partitions = self.state_partitions or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = int(
            next(target_dir.names("_lanes/*"), math.ceil(math.sqrt(num_partitions)))
        )
        target_dir.touch(f"_lanes/{num_buckets}")
        return num_buckets

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        def with_salt_and_watermark(
            df: DataFrame, side: str, salt: Column
        ) -> DataFrame:
            salted_df = df.withColumns(
                {
                    "lane": salt,
                    f"{side}_time": as_event_time(F.col(f"{side}_loaded_at")),
                }
            )
            return salted_df.withWatermark(
                f"{side}_time", f"{self.disorder_hours} hours"
            )

        def select_arrival_metadata(feed: str) -> DataFrame:
            file_path = feeds[feed].metadataColumn("_metadata")["file_path"]
            return feeds[feed].select(
                *REQUISITION_KEY,
                F.lit(feed).alias("feed"),
                file_path.alias("file"),
                "loaded_at",
            )

        headers_df, lines_df = _prepare_join_sides(**feeds)
        line_hash = F.hash(
            ORIGINAL_NAME, "value_pr_usd", "line_loaded_at", F.spark_partition_id()
        )
        headers_df = with_salt_and_watermark(
            headers_df, "header", F.explode(F.lit(list(range(self.lanes))))
        )
        lines_df = with_salt_and_watermark(
            lines_df, "line", F.pmod(line_hash, F.lit(self.lanes))
        )

        # Matching uses wall-clock timestamps. The event-time bound only controls state retention; it has a two-hour
        # margin because Spark adds days to an instant in the session time zone.
        retention = f"INTERVAL {MATCH_WINDOW_DAYS} DAYS 2 HOURS"
        joined_df = headers_df.join(lines_df, [*REQUISITION_KEY, "lane"])
        pairs_df = _filter_to_match_window(
            joined_df.filter(
                f"line_time >= header_time - {retention} AND line_time <= header_time + {retention}"
            )
        )
        # The join silently drops late rows, so each input row's metadata also bypasses it in the same micro-batch.
        arrivals_df = union_by_name(map(select_arrival_metadata, self.feeds)).filter(
            all_not_null(*REQUISITION_KEY)
        )
        return [
            StreamQuerySpec(
                union_by_name([pairs_df, arrivals_df]),
                self.pairs,
                self._store,
                follow_up=self._match_late_rows,
            )
        ]

    def _store(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        arrivals_df = batch_df.filter(all_not_null("feed"))
        if not self._progress.has(label) and (watermark := self._horizon()):
            late_df = arrivals_df.filter(
                F.col("loaded_at") <= timestamp_literal(watermark)
            ).select("feed", *REQUISITION_KEY, "loaded_at")
            if late_count := late_df.count():
                log.warning(
                    "%d rows of %s are behind the watermark; see %s",
                    late_count,
                    label,
                    self.set_aside.location,
                )
                self.set_aside.append(late_df, label)
                self._unsettled.append(late_df, label)
        self._progress.append(
            arrivals_df.groupBy("feed", "file").agg(
                F.max("loaded_at").alias("loaded_at")
            ),
            label,
        )
        self.pairs.append(
            batch_df.filter(F.col("feed").isNull()).drop("feed", "file", "loaded_at"),
            label,
        )

    def _horizon(self) -> datetime | None:
        """Return the current watermark, at or before which rows are late, or None until both feeds have data."""
        if not self._progress.exists():
            return None
        max_load_times = [
            loaded_at
            for _, loaded_at in self._progress.read()
            .groupBy("feed")
            .agg(F.max("loaded_at"))
            .collect()
        ]
        return (
            min(max_load_times) - timedelta(hours=self.disorder_hours)
            if len(max_load_times) == len(self.feeds)
            else None
        )

    def _match_late_rows(self, label: str) -> None:
        """Rejoin the processed rows in the match window around pending late rows, and append any missing pairs.

        The streaming join emits a pair only in the batch where its second row arrives, so it can't emit these later.
        """
        if (
            not self._unsettled.exists()
            or (late_df := self._unsettled.read()).isEmpty()
        ):
            return
        match_window = day_interval(MATCH_WINDOW_DAYS)
        since = (F.min("loaded_at") - match_window).alias("since")
        until = (F.max("loaded_at") + match_window).alias("until")
        time_ranges_df = materialize(
            late_df.groupBy(*REQUISITION_KEY).agg(since, until)
        )

        def filter_to_time_ranges(df: DataFrame, *time_cols: str) -> DataFrame:
            in_range = F.expr(
                " AND ".join(
                    f"{time_col} >= since AND {time_col} <= until"
                    for time_col in time_cols
                )
            )
            return lookup(
                df, time_ranges_df, REQUISITION_KEY, "left_semi", condition=in_range
            )

        def reload_feed(feed: str) -> DataFrame:
            # Safe to collect: the stream already holds the same paths on the driver.
            files = (
                self._progress.read()
                .filter(F.col("feed") == feed)
                .select("file")
                .collect()
            )
            df = self.spark.read.schema(SOURCE_SCHEMAS[feed]).parquet(
                *(unquote(file_path) for (file_path,) in files)
            )
            return materialize(filter_to_time_ranges(df, "loaded_at"))

        expected_df = _filter_to_match_window(
            fan_out(
                *_prepare_join_sides(*map(reload_feed, self.feeds)),
                REQUISITION_KEY,
                "inner",
            )
        )
        existing_df = filter_to_time_ranges(
            self.pairs.read(), "header_loaded_at", "line_loaded_at"
        )
        self.pairs.append(expected_df.exceptAll(existing_df), f"late-{label}")
        self._unsettled.replace(
            late_df.filter(
                F.col("loaded_at") + match_window > timestamp_literal(self._horizon())
            ),
            f"late-{label}",
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def _prepare_join_sides(
    pr_header: DataFrame, pr_detail: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop headers and lines with a null join key, and select the columns each side contributes to the output."""
    headers_df, lines_df = (
        df.filter(all_not_null(*REQUISITION_KEY)) for df in (pr_header, pr_detail)
    )
    loaded_at = F.col("loaded_at")
    value_usd = nan_to_null("value_pr_usd").alias("value_pr_usd")
    return (
        headers_df.select(
            *REQUISITION_KEY, "supplier_id", loaded_at.alias("header_loaded_at")
        ),
        lines_df.select(
            *REQUISITION_KEY,
            ORIGINAL_NAME,
            value_usd,
            loaded_at.alias("line_loaded_at"),
        ),
    )


def _filter_to_match_window(joined_df: DataFrame) -> DataFrame:
    in_window = F.abs(
        F.col("line_loaded_at") - F.col("header_loaded_at")
    ) <= day_interval(MATCH_WINDOW_DAYS)
    output_cols = [
        *REQUISITION_KEY,
        "supplier_id",
        ORIGINAL_NAME,
        "value_pr_usd",
        "header_loaded_at",
        "line_loaded_at",
    ]
    return joined_df.filter(in_window).select(*output_cols)


class FrequentNames(StreamJob):
    """Track the supplier names covering 90% of requisition rows by upserting ``counts`` and recomputing ``top``."""

    feeds = ("pr_header", "pr_detail")

    @cached_property
    def counts(self) -> KeyedTable:
        # The Pareto cutoff always reads all counts, so they are compacted into one snapshot per batch.
        return KeyedTable(
            self.spark, f"{self.target}/counts", [ORIGINAL_NAME], compact_after=1
        )

    @cached_property
    def top(self) -> Table:
        return Table(self.spark, f"{self.target}/top")

    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        counts_df = pareto.weigh_by_count(
            union_requisitions(feeds["pr_header"], feeds["pr_detail"]), ORIGINAL_NAME
        )
        return [
            StreamQuerySpec(
                counts_df,
                self.counts,
                self.counts.upsert,
                "update",
                follow_up=self._republish,
            )
        ]

    def _republish(self, label: str) -> None:
        self.top.replace(
            pareto.apply_pareto_cutoff(
                self.counts.read(), ORIGINAL_NAME
            ).withColumnRenamed("weight", "row_count"),
            label,
        )

    def result(self) -> DataFrame:
        return self.top.read()


def stream_pr_line_match(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    disorder_hours: int = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Join streaming requisition lines to their streaming headers when both arrive within a week of each other."""
    return replay(LineMatching(spark, sources, target, disorder_hours))


def stream_pr_pareto(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Maintain the list of supplier names covering 90% of requisition rows from streaming headers and lines."""
    return replay(FrequentNames(spark, sources, target))
