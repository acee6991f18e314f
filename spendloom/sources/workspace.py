"""Materialize intermediate results on shared cluster storage.

Results are written as Parquet under ``spark.checkpoint.dir``. This truncates the lineage, survives executor loss
and gives the planner accurate size statistics for choosing join strategies.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from spendloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SCRATCH_NAMESPACE_SETTING = "spark.spendloom.scratchNamespace"

_folder_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _create_run_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).make_temporary_subfolder("spendloom")


def _get_run_folder(spark: SparkSession) -> str:
    with _folder_lock:
        return _create_run_folder(spark, shared_folder(spark))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up on application exit."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Free storage on exit by deleting all data materialized in this context, including by its concurrent steps."""
    with Folder(spark, _get_run_folder(spark)).passing_subfolder("steps") as location:
        token = _step_folder.set(location)
        try:
            yield
        finally:
            _step_folder.reset(token)


def _step_path(spark: SparkSession) -> str:
    return f"{_step_folder.get() or _get_run_folder(spark)}/step-{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, so it is computed only once."""
    path = _step_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and return it with the global ``aggregates``, collected as observed metrics of the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, Row(**observation.get)


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``df`` with one bucket per shuffle partition, enabling shuffle-free bucketed joins on ``keys``.

    If ``df`` comes directly from an aggregation on the same keys, the write needs no extra shuffle either.

    Spark reads bucketing metadata only from the session catalog, so a table is created and immediately dropped; the
    DataFrame remains valid. The table uses the ``default`` namespace unless ``spark.spendloom.scratchNamespace`` is set.
    """
    spark = df.sparkSession
    num_buckets = shuffle_partitions(df)
    table_name = f"spark_catalog.{spark.conf.get(SCRATCH_NAMESPACE_SETTING, 'default')}.spendloom_step_{uuid4().hex}"
    df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=_step_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job.

    The estimate is based on file sizes and assumes that filters and aggregates drop no rows and that joins multiply
    them, so it tends to be too high. The exception is rows generated by ``explode``, which are not counted.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. This does not bound memory usage."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold, regardless of join fan-out."""
    inputs = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    ) <= _broadcast_threshold(df)


def _broadcast_threshold(df: DataFrame) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df)
