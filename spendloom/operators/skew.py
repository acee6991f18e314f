"""Single-pass hot key detection that shuffles only one sketch per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.sources.workspace import shuffle_partitions

# The sketch detects every key with more than about 1/16 of the average rows per task.
TRACKED_PER_TASK, MOST_TRACKED = 64, 1_000_000


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def approx_top_keys(df: DataFrame, keys: Sequence[str], k: int) -> Column:
    """Build an aggregate that returns the :func:`key_hash` and estimated row count of the ``k`` most frequent keys."""
    max_tracked = min(TRACKED_PER_TASK * max(shuffle_partitions(df), 100), MOST_TRACKED)
    return F.call_function(
        "approx_top_k", key_hash(keys), F.lit(min(k, max_tracked)), F.lit(max_tracked)
    )


def collect_top_keys(
    df: DataFrame, keys: Sequence[str], k: int
) -> tuple[dict[int, int], int]:
    """Collect the result of :func:`approx_top_keys` and the total row count."""
    ((top_keys, n_rows),) = df.select(
        approx_top_keys(df, keys, k), F.count("*")
    ).collect()
    return dict(top_keys), n_rows
