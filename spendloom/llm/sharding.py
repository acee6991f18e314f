"""Contiguous, size-balanced shards, built by splitting the rows' cumulative size into equal ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.frames import nest_columns, unnest_columns
from spendloom.llm.prefix_sums import with_prefix_sums
from spendloom.sources.workspace import materialize


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    order_by: Sequence[Column | str],
    group: Column | None = None,
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` (the row number within the shard), following ``order_by``.

    Each row goes to the shard containing its midpoint, so shards deviate from the target size by at most the maximum
    row size. If ``group`` is given, rows are sorted by it first, keeping each group contiguous. A shard boundary snaps
    to the nearer end of a group no larger than the largest row; larger groups are split, since balance takes priority.

    Null sizes count as 0, nulls sort first, and tied or duplicate rows each get their own slot. Small inputs may leave
    some shards empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    nested = materialize(
        nest_columns(
            df,
            size=F.coalesce(size.cast("bigint"), F.lit(0)),
            group=F.struct((F.lit(0) if group is None else group).alias("value")),
            key=F.struct(*order_by),
            arrival=F.monotonically_increasing_id(),
        )
    )
    total_size, max_size = nested.agg(
        F.greatest(F.sum("size"), F.lit(1)), F.zeroifnull(F.max("size"))
    ).first()
    with_offsets = with_prefix_sums(nested, ["group", "key", "arrival"], "size")

    def shard_at(fraction: float, shift: int = 0) -> Column:
        position = F.col("size_before") + shift + F.col("size") * fraction
        return F.least(
            F.floor(position * n_shards / total_size), F.lit(n_shards - 1)
        ).cast("int")

    # This margin fully covers a small group that crosses a boundary, and covers more than max_size of a larger one.
    near_boundary = with_offsets.filter(
        shard_at(0.0, -max_size - 1) != shard_at(1.0, max_size + 1)
    )
    groups = near_boundary.groupBy("group").agg(
        F.min("size_before").alias("size_before"), F.sum("size").alias("size")
    )
    small_boundary_groups = groups.filter(
        (shard_at(0.0) != shard_at(1.0)) & (F.col("size") <= F.lit(max_size))
    )
    # Both broadcasts hold at most one row per shard.
    overrides = F.broadcast(
        small_boundary_groups.select("group", shard_at(0.5).alias("shard"))
    )
    sharded = with_offsets.join(overrides, "group", "left").withColumn(
        "shard", F.coalesce("shard", shard_at(0.5))
    )
    shard_starts = F.broadcast(
        sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    )
    slot = F.col("rows_before") - F.col("first_row")
    return unnest_columns(
        sharded.join(shard_starts, "shard"), shard=F.col("shard"), slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition per shard to a new ``path``. Within a shard, file names sort in slot order."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
