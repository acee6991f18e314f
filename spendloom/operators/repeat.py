"""Row replication for arbitrarily large repeat counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.sources.workspace import shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repeat_rows(
    df: DataFrame, n_copies: Column, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``n_copies`` times (must be at least 1), numbering the copies from 1. Scans ``df`` twice.

    The first ``chunk`` copies are generated without a shuffle. Further chunks are repartitioned across all tasks, so a
    row with billions of copies neither builds one huge array nor creates a straggler task.
    """
    extra_offsets = F.explode(F.sequence(F.lit(chunk), n_copies - 1, F.lit(chunk)))
    extra_chunks = df.filter(n_copies > chunk).withColumn("_offset", extra_offsets)
    repartitioned = extra_chunks.repartition(
        shuffle_partitions(df), *extra_chunks.columns
    )
    chunks = df.withColumn("_offset", F.lit(0)).union(repartitioned)
    copy_indices = F.sequence(
        F.col("_offset") + 1, F.least(F.col("_offset") + chunk, n_copies)
    )
    return chunks.select(*df.columns, F.explode(copy_indices).alias(index_col))
