"""Split new source rows into incremental loads, so that each row belongs to exactly one load across all runs."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.loads.ledger import SourceDelta, Ledger
from spendloom.sources.files import Folder
from spendloom.sources.readers import Feed
from spendloom.sources.workspace import short_lived_steps


class Load(NamedTuple):
    """A complete batch of rows. Target tables record its label and skip replays, which makes writes idempotent.

    Labels increase with each source scan. ``folder`` is the path of the staged rows, relative to the :class:`LoadLog`.
    """

    label: str
    rows: DataFrame
    period: int = 0
    folder: str = ""


class SourceChangedError(RuntimeError):
    """The source changed between two reads of the same scan. Nothing was committed, so the job is safe to retry."""


class LoadLog:
    """A write-ahead log of the loads from one source.

    A scan stages the rows missing from the :class:`Ledger` in the log's folder, then commits them to the ledger.
    Committed loads are immutable: a load retried after an interruption has the same rows, regardless of later source
    changes. A run deletes the data it staged once all its loads are finished.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._ledger = Ledger(spark, f"{self._folder.location}/ledger")
        if self._folder.has("planned"):
            raise ValueError(
                f"{location} records its loads by time alone, not by their rows; use a new target"
            )

    def pending(self, feed: Feed, period: Column | None = None) -> list[Load]:
        """Scan the source and return all unfinished loads, ordered by scan and then by ``period``.

        New rows are partitioned into one load per integer ``period``, which defaults to the year of ``loaded_at``.
        The first scan produces a load even if the source is empty.
        """
        with short_lived_steps(self._spark):
            if delta := self._ledger.arrivals(feed):
                self._take(delta, F.year("loaded_at") if period is None else period)
        return list(self._unfinished(feed.rows.schema))

    def finish(self, load: Load) -> None:
        scan_dir = load.folder.rpartition("/")[0]
        self._folder.touch(f"{scan_dir}/_finished-{load.period}")
        self._release(scan_dir)

    def _take(self, delta: SourceDelta, period: Column) -> None:
        latest, df = self._ledger.latest(), delta.rows
        scan_dir = self._folder.make_own_subfolder(
            f"scans/{latest.number + 1 if latest else 1:06d}"
        )
        location = f"{self._folder.location}/{scan_dir}"
        if delta.count:
            observation = Observation()
            period_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
                "period", period.cast("int")
            )
            period_df.write.partitionBy("period").parquet(location, mode="append")
            if observation.get["rows"] != delta.count:
                raise SourceChangedError(
                    f"{delta.count} new rows were counted, but {observation.get['rows']} read"
                )
        elif not latest:
            df.limit(0).write.parquet(f"{location}/period=0")
        staged_df = self._spark.read.schema(df.schema).parquet(
            location, recursiveFileLookup=True
        )
        self._ledger.record(staged_df, delta.notes, scan_dir.removeprefix("scans/"))
        self._release(scan_dir)

    def _release(self, scan_dir: str) -> None:
        if not self._open_periods(scan_dir):
            self._folder.discard_if_own(scan_dir)

    def _unfinished(self, schema: StructType) -> Iterator[Load]:
        # Skip scans that were never committed to the ledger; a later scan has staged their rows again.
        for scan_id in filter(self._ledger.has, sorted(self._folder.names("scans/*"))):
            for period in self._open_periods(f"scans/{scan_id}"):
                folder = f"scans/{scan_id}/period={period}"
                df = self._spark.read.schema(schema).parquet(
                    f"{self._folder.location}/{folder}"
                )
                yield Load(
                    f"load-{scan_id.partition('-')[0]}-{period:04d}", df, period, folder
                )

    def _open_periods(self, scan_dir: str) -> list[int]:
        periods = (
            int(name.removeprefix("period="))
            for name in self._folder.names(f"{scan_dir}/period=*")
        )
        return sorted(
            period
            for period in periods
            if not self._folder.has(f"{scan_dir}/_finished-{period}")
        )


def apply_new_loads(
    feed: Feed, target: str, merge: Callable[[Load], None], period: Column | None = None
) -> list[str]:
    """Call ``merge`` on each load that is still pending for the ``target`` folder, and return the load labels."""
    log = LoadLog(feed.rows.sparkSession, f"{target}/_loads")
    loads = log.pending(feed, period)
    for load in loads:
        with short_lived_steps(feed.rows.sparkSession):
            merge(load)
        log.finish(load)
    return [load.label for load in loads]
