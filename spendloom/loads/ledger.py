"""Detect source rows that haven't been ingested yet.

A source may add rows with any ``loaded_at`` and purge old ones, and it has no primary key. Rows are therefore
identified by content, and each is ingested as many times as its highest count in any one source snapshot. Change
detection runs in three stages, so the cost of a run scales with the changes rather than the size of the source:

1. A *file* whose path, size and modification time are in the manifest is skipped, and its stored row counts and
   checksums per load hour are reused. A source without files, such as a query, is re-aggregated by hour on each run,
   without shuffling raw rows.
2. An *hour* whose row count and checksum are already recorded has no new rows. All rows in an unseen hour are new.
3. Only in the remaining hours is each *row* compared with the ingested rows, and the comparison shuffles only digests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.functions.dates import hour_number
from spendloom.functions.digests import checksum, row_digest
from spendloom.operators.joins import lookup, with_join_hint
from spendloom.operators.repeat import repeat_rows
from spendloom.operators.unions import union_by_name
from spendloom.sources.readers import Feed
from spendloom.sources.tables import Table, Version
from spendloom.sources.workspace import materialize, materialize_with_metrics

FILE_KEY = ["path", "bytes", "modified"]
HOUR_STATE_COLUMNS = ["hour", "rows", "checksum"]
DIGEST_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class SourceDelta:
    """A source's new ``rows``, their ``count``, and the file and hour metadata (``notes``) to commit on ingestion."""

    rows: DataFrame
    count: int
    notes: DataFrame


class Ledger(Table):
    """The ingestion state of one source, stored as three kinds of entries: ``file``, ``hour`` and ``row``.

    A row entry holds the load hour and a 128-bit digest. All entries from a scan are committed atomically.
    """

    SCHEMA = """
        path string, bytes bigint, modified bigint, hour bigint, rows bigint, checksum decimal(38,0),
        low bigint, high bigint, kind string"""

    def arrivals(self, feed: Feed) -> SourceDelta | None:
        """Return the source's delta against the ledger, or ``None`` if nothing is new. The ledger is not modified."""
        is_new = F.col("is_new")
        summaries, file_metrics = materialize_with_metrics(
            self._summarize(feed), new=F.count_if(is_new)
        )
        hour_states = summaries.groupBy("hour").agg(
            F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum")
        )
        pending_hours, hour_metrics = materialize_with_metrics(
            self._unsettled(hour_states),
            unsettled=F.count("*"),
            new_rows=total("rows", is_new),
            first_changed=F.min(F.when(~is_new, F.col("hour"))),
            last_changed=F.max(F.when(~is_new, F.col("hour"))),
        )
        if self.exists() and not file_metrics.new and not hour_metrics.unsettled:
            return None

        def filter_by_hours(df: DataFrame, condition: Column) -> DataFrame:
            selected_hours = pending_hours.filter(condition).select("hour")
            return lookup(
                df,
                with_join_hint(selected_hours, hour_metrics.unsettled),
                ["hour"],
                "left_semi",
            )

        source_df = self._open(feed, filter_by_hours(summaries, F.lit(True)))
        entries = source_df.select(
            F.struct("*").alias("row"), *_row_entry(source_df.columns)
        )
        new_df = filter_by_hours(entries, is_new).select("row.*")
        count = hour_metrics.new_rows
        if hour_metrics.first_changed is not None:
            ingested_df = self._entries("row").filter(
                F.col("hour").between(
                    hour_metrics.first_changed, hour_metrics.last_changed
                )
            )
            late_df, late_count = _find_new_rows(
                filter_by_hours(entries, ~is_new), filter_by_hours(ingested_df, ~is_new)
            )
            new_df = new_df.union(late_df)
            count = count + late_count
        metadata_df = union_by_name(
            [
                _with_kind("file", summaries.filter(is_new)),
                _with_kind("hour", pending_hours),
            ]
        )
        return SourceDelta(new_df, count, metadata_df.drop("is_new"))

    def record(self, df: DataFrame, metadata_df: DataFrame, label: str) -> None:
        """Record the rows of ``df`` as ingested, along with the file and hour metadata of their :class:`SourceDelta`."""
        self.append(
            union_by_name(
                [metadata_df, _with_kind("row", df.select(*_row_entry(df.columns)))]
            ),
            label,
        )

    def _summarize(self, feed: Feed) -> DataFrame:
        """Return the row count and checksum per source file and hour, flagging unseen files with ``is_new``."""
        aggs = [
            F.count("*").alias("rows"),
            checksum(row_digest(feed.rows.columns)).alias("checksum"),
        ]
        hour = hour_number("loaded_at").alias("hour")
        if feed.files is None:
            null_file_key = [
                F.expr(f"{dtype}(NULL) AS {name}")
                for name, dtype in zip(FILE_KEY, ("string", "bigint", "bigint"))
            ]
            return feed.rows.groupBy(hour).agg(
                *aggs, *null_file_key, F.lit(False).alias("is_new")
            )
        files_df = feed.files.select(*_file_identity(feed.files))
        stored_summaries = []
        if self.exists():
            manifest = self._entries("file").select(
                *FILE_KEY, *HOUR_STATE_COLUMNS, F.lit(False).alias("is_new")
            )
            stored_summaries = [lookup(manifest, files_df, FILE_KEY, "left_semi")]
            files_df = files_df.join(
                manifest.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
            )
        new_df = self._open(feed, files_df)
        new_summaries = new_df.groupBy(*_file_identity(new_df), hour).agg(
            *aggs, F.lit(True).alias("is_new")
        )
        return union_by_name([new_summaries, *stored_summaries])

    def _open(self, feed: Feed, files_df: DataFrame) -> DataFrame:
        """Read the source, pruning the scan to ``files_df`` if the source is file-based and the ledger exists."""
        if feed.files is None or not self.exists():
            return feed.rows
        # Safe to collect: these are a subset of the paths Spark has already listed on the driver.
        paths = [path for (path,) in files_df.select("path").distinct().collect()]
        return feed.rows.filter(
            feed.rows.metadataColumn("_metadata")["file_path"].isin(paths)
        )

    def _unsettled(self, hour_states: DataFrame) -> DataFrame:
        """Return hours whose row count and checksum match no recorded state, flagging unseen hours with ``is_new``."""
        if not self.exists():
            return hour_states.withColumn("is_new", F.lit(True))
        recorded_states = self._entries("hour")
        known_hours = recorded_states.select(
            "hour", F.lit(False).alias("is_new")
        ).distinct()
        return (
            hour_states.join(recorded_states, HOUR_STATE_COLUMNS, "left_anti")
            .join(known_hours, "hour", "left")
            .fillna({"is_new": True})
        )

    def _entries(self, kind: str) -> DataFrame:
        return self.read().filter(F.col("kind") == kind)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Sort by hour so that reads can use Parquet min/max statistics to skip the digests of other hours.
        return df.sortWithinPartitions("kind", "hour").write.partitionBy("kind")

    def _scan(self, *versions: Version) -> DataFrame:
        return union_by_name(
            self.spark.read.schema(self.SCHEMA).parquet(
                f"{self.location}/{version.name}"
            )
            for version in versions
        )


def _find_new_rows(
    source_df: DataFrame, ingested_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the multiset difference ``source_df`` minus ``ingested_df``, compared by digest, and its row count."""
    signed_counts = source_df.select(*DIGEST_COLUMNS, F.lit(1).alias("copies")).union(
        ingested_df.select(*DIGEST_COLUMNS, F.lit(-1))
    )
    net_counts = signed_counts.groupBy(*DIGEST_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )
    missing_df, metrics = materialize_with_metrics(
        net_counts.filter("copies > 0"), digests=F.count("*"), rows=total("copies")
    )
    distinct_df = (
        lookup(
            source_df,
            with_join_hint(missing_df, metrics.digests),
            DIGEST_COLUMNS,
            "inner",
        )
        .select("row", "copies")
        .distinct()
    )
    return (
        repeat_rows(materialize(distinct_df), F.col("copies"), "copy").select("row.*"),
        metrics.rows,
    )


def _row_entry(columns: Sequence[str]) -> list[Column]:
    digest_cols = (
        row_digest(columns, seed).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    )
    return [hour_number("loaded_at").alias("hour"), *digest_cols]


def _file_identity(df: DataFrame) -> list[Column]:
    metadata = df.metadataColumn("_metadata")
    key_cols = [
        metadata["file_path"],
        metadata["file_size"],
        F.unix_micros(metadata["file_modification_time"]),
    ]
    return [col.alias(name) for col, name in zip(key_cols, FILE_KEY)]


def _with_kind(kind: str, entries: DataFrame) -> DataFrame:
    return entries.withColumn("kind", F.lit(kind))
