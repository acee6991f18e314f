"""Shared infrastructure for streaming jobs: input feeds, checkpoints and exactly-once writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.sources.readers import Sources
from spendloom.sources.schemas import SOURCE_SCHEMAS
from spendloom.sources.tables import Table
from spendloom.sources.workspace import scratch_path, short_lived_steps

# Applied unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state off-heap and upload only its changelog with each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for a watermark, so a no-data micro-batch would have nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Inferred null filters are dropped from the plan while a feed is idle. That changes the nullability of a join's
    # state schema, which would make the query fail on restart.
    "spark.sql.constraintPropagation.enabled": "false",
}

# With the default maxFileAge, Spark silently skips files over a week older than the latest file it has seen.
INBOX_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamQuerySpec:
    """Definition of a streaming query and its sink.

    ``store`` writes each micro-batch of ``rows`` to ``table`` under a batch label. ``follow_up`` is then called with
    the same label to update derived tables.
    """

    rows: DataFrame
    table: Table
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    follow_up: Callable[[str], None] | None = None

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        with short_lived_steps(self.table.spark):
            if self.table.has(label):
                # The job stopped between the write and Spark's commit. The batch must still run to update the state.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.store(batch_df, label)
            if self.follow_up:
                self.follow_up(label)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<inbox>/<feed>/`` into tables under ``target``.

    Spark's checkpoint, stored with each table, replays an interrupted micro-batch with the same rows, and table writes
    are idempotent per batch label. Together they give exactly-once processing. ``sources`` supplies the static tables
    that a job reads in full.

    ``state_partitions`` may be set before the first start, after which it is fixed by the checkpoint. Each partition
    is a state store that has to be committed with every batch. It defaults to the session's shuffle partition count.
    """

    feeds: tuple[str, ...]
    state_partitions: int | None = None

    def __init__(
        self, spark: SparkSession, sources: Sources, target: str | None = None
    ):
        self.spark = spark
        self.sources = sources
        self.target = target or scratch_path(spark, type(self).__name__)

    @abstractmethod
    def flows(self, feeds: Mapping[str, DataFrame]) -> list[StreamQuerySpec]:
        """Define the job's queries over its streaming ``feeds``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, inbox: str, every: str | None = None, max_files: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with ``every`` as the trigger interval, or with an available-now trigger if it is unset."""
        options = INBOX_OPTIONS | (
            {"maxFilesPerTrigger": max_files} if max_files else {}
        )
        feeds = {
            name: self.spark.readStream.schema(SOURCE_SCHEMAS[name])
            .options(**options)
            .parquet(f"{inbox}/{name}")
            for name in self.feeds
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        query_specs = self.flows(feeds)
        with _override_stream_settings(self.spark, self.state_partitions):
            return [
                spec.rows.writeStream.outputMode(spec.output_mode)
                .option("checkpointLocation", f"{spec.table.location}/_checkpoint")
                .foreachBatch(spec.process)
                .trigger(**trigger)
                .start()
                for spec in query_specs
            ]

    def catch_up(self, inbox: str, max_files: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        queries = self.start(inbox, max_files=max_files)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _override_stream_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's settings. A streaming query retains the settings it was started with."""
    with _settings_lock:
        overrides = {
            key: value
            for key, value in STREAM_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
