"""SparkSession setup with tuned defaults, and helpers for running steps concurrently."""

from collections import UserDict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Applied unless already set by the cluster or the caller. These settings do not affect job results.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}

# Static settings, fixed at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same stages, so keep their compiled code in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "spendloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and shared workspace come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``step`` to all items concurrently, so that short stages don't leave the cluster idle.

    All steps run to completion before the first exception, if any, is raised.
    """
    with in_progress(
        spark, lambda index: step(items[index]), range(len(items))
    ) as results:
        return list(results.values())


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, call, steps)


@contextmanager
def in_progress(
    spark: SparkSession, step: Callable[[Item], Result], items: Collection[Item]
) -> Iterator[Mapping[Item, Result]]:
    """Submit ``step`` to a thread pool for each item and yield a mapping from item to result.

    A lookup blocks on that item's result only; exiting the context waits for all of them. The steps inherit the
    caller's job group and its workspace directory for intermediate results.
    """
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step), item
            )
            for item in items
        }
        yield _FutureResults(futures)
    for future in futures.values():
        future.result()


class _FutureResults(UserDict):
    def __getitem__(self, item):
        return self.data[item].result()
