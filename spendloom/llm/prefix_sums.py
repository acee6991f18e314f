"""Compute prefix sums over a global sort order using per-partition totals."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.tasks import ship_package
from spendloom.sources.workspace import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: the count and ``size_col`` sum of preceding rows in ``order_by`` order.

    Rows are range-partitioned and sorted, and each task computes local prefix sums. Only the partition totals are
    collected, to derive each partition's offset. ``df`` is read twice. ``order_by`` must uniquely identify each row, so
    that a partition boundary can fall between any two rows.

    Rows stay in the JVM; only their sizes pass through Python. A window function would require a second shuffle.
    """

    def compute_local_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_count = running_size = 0
        for batch in batches:
            sizes = batch.to_numpy().astype(np.int64)
            prefix_sums = [
                running_count + np.arange(len(sizes)),
                running_size + np.cumsum(sizes) - sizes,
            ]
            yield pa.StructArray.from_arrays(
                prefix_sums, ["rows_before", "size_before"]
            )
            running_count = running_count + len(sizes)
            running_size = running_size + sizes.sum()

    ship_package(df.sparkSession)
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("range", F.spark_partition_id())
    )
    local_sums_udf = F.arrow_udf(
        compute_local_sums, "rows_before bigint, size_before bigint"
    ).asNondeterministic()
    # Range boundaries are randomly sampled, so the totals and the result must read the same materialized rows.
    local_sums = materialize(
        partitioned.withColumn("in_range", local_sums_udf(size_col))
        .select("*", "in_range.*")
        .drop("in_range")
    )
    totals = (
        local_sums.groupBy("range")
        .agg(F.count("*").alias("rows_before"), F.sum(size_col).alias("size_before"))
        .collect()
    )

    def get_partition_offset(name: str) -> Column:
        partition_totals = {row["range"]: row[name] for row in totals}
        offsets = accumulate(
            (
                partition_totals.get(i, 0)
                for i in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
        return F.lit(np.fromiter(offsets, np.int64))[F.col("range")]

    global_sums = {
        name: F.col(name) + get_partition_offset(name)
        for name in ("rows_before", "size_before")
    }
    return local_sums.withColumns(global_sums).drop("range")
