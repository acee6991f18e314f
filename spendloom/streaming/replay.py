"""Backfill a streaming job from historical data, before or instead of running it live."""

from pyspark.sql import DataFrame

from spendloom.loads.batches import Load, LoadLog
from spendloom.operators.unions import union_by_name
from spendloom.session import map_concurrently
from spendloom.sources.files import Folder
from spendloom.sources.readers import open_feed
from spendloom.sources.workspace import estimated_bytes, shuffle_partitions
from spendloom.streaming.job import StreamJob

HISTORY_BYTES_PER_PARTITION = 32 * 2**20


def replay(job: StreamJob) -> DataFrame:
    """Run the job on the unprocessed rows of its source tables, one year at a time, and return its result.

    Files land in ``<target>/inbox``, where a live feed can take over. The job is restarted from its checkpoint
    for each year. A replay is safe to interrupt and rerun, and later runs copy only the rows added to the source
    tables since, regardless of their ``loaded_at``.
    """
    target_dir = Folder(job.spark, job.target)
    source_feeds = map_concurrently(
        job.spark, lambda name: open_feed(job.spark, job.sources, name), job.feeds
    )
    feeds = dict(zip(job.feeds, source_feeds))
    job.state_partitions = job.state_partitions or _estimate_partition_count(
        union_by_name(feed.rows for feed in source_feeds)
    )
    load_logs = {
        name: LoadLog(job.spark, f"{job.target}/_loads/{name}") for name in feeds
    }

    def prepare_pending_loads(name: str) -> list[tuple[str, Load]]:
        target_dir.make_subfolder(f"inbox/{name}")
        return [(name, load) for load in load_logs[name].pending(feeds[name])]

    def publish_load(name: str, load: Load) -> None:
        if not target_dir.has(f"inbox/{name}/{load.label}"):
            target_dir.move(
                f"_loads/{name}/{load.folder}", f"inbox/{name}/{load.label}"
            )
        load_logs[name].finish(load)

    pending_loads = sum(
        map_concurrently(job.spark, prepare_pending_loads, job.feeds), []
    )
    for year in sorted({load.period for _, load in pending_loads}):
        for name, load in pending_loads:
            if load.period == year:
                publish_load(name, load)
        job.catch_up(f"{job.target}/inbox")
    if not pending_loads:
        job.catch_up(f"{job.target}/inbox")
    return job.result()


def _estimate_partition_count(history_df: DataFrame) -> int:
    """Estimate a partition count from the core count and data size, capped at the session's shuffle partitions."""
    num_cores = history_df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, estimated_bytes(history_df) // HISTORY_BYTES_PER_PARTITION),
        shuffle_partitions(history_df),
    )
