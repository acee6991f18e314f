"""Running totals and previous-value lookups over groups of any size.

A window function sends an entire group to one task. Normal-sized groups use a plain window, and a frequency sketch
detects the skewed groups that would overload a task. Those are range-partitioned evenly by sort order instead, and the
window runs within each range. Only the last group of a range can continue into the next one, so just one row per range
needs to be carried over.

``order_by`` should be nearly unique within a group, since tied rows can't be split across ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.skew import collect_top_keys, key_hash
from spendloom.sources.workspace import materialize, shuffle_partitions

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    No range partitioning is needed: Spark recognises the pattern and keeps only ``n`` rows per group before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``sums`` with its running sum within the group, including the current row."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    preceding_sums = _with_preceding_aggregates(
        df, group_cols, order_by, sums, F.sum, null_safe_add
    )
    return preceding_sums.withColumns(
        {name: null_safe_add(F.col(name), value) for name, value in sums.items()}
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` among the group's preceding rows."""
    return _with_preceding_aggregates(
        df,
        group_cols,
        order_by,
        {output_col: value},
        lambda c: F.last(c, ignorenulls=True),
        F.coalesce,
    )


def _with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate each value over the group's preceding rows. ``combine`` merges a later and an earlier partial result."""
    if not group_cols:
        return _aggregate_over_ranges(
            df, group_cols, order_by, values, aggregate, combine
        )
    df, group_hash, n_partitions = (
        materialize(df),
        key_hash(group_cols),
        shuffle_partitions(df),
    )
    top_groups, n_rows = collect_top_keys(df, group_cols, n_partitions)
    skewed_hashes = [
        digest for digest, count in top_groups.items() if count * n_partitions > n_rows
    ]

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = {
        name: aggregate(value).over(preceding_window) for name, value in values.items()
    }
    non_skewed = df.filter(~group_hash.isin(skewed_hashes)).withColumns(preceding_aggs)
    if not skewed_hashes:
        return non_skewed
    return non_skewed.unionByName(
        _aggregate_over_ranges(
            df.filter(group_hash.isin(skewed_hashes)),
            group_cols,
            order_by,
            values,
            aggregate,
            combine,
        )
    )


def _aggregate_over_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    range_window = Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    # Range bounds come from random sampling, so both uses below must read the same materialized rows.
    ranges = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(shuffle_partitions(df), "_range")
        .select(
            "*",
            F.lead(F.lit(False), default=True).over(range_window).alias("_is_last"),
            *(
                aggregate(value).over(preceding_window).alias(name)
                for name, value in values.items()
            ),
        )
    )

    inclusive_aggs = [
        combine(value, F.col(name)).alias(name) for name, value in values.items()
    ]
    end_state = F.struct(group_key.alias("_group"), *inclusive_aggs)
    range_end_states = (
        ranges.filter("_is_last")
        .groupBy("_range")
        .agg(F.max(end_state).alias("closing"))
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_range")
    carry_over = range_end_states.select("_range", "closing.*").select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_next_range"),
        "_group",
        F.struct(
            *(
                aggregate(F.col(name)).over(cumulative_window).alias(name)
                for name in values
            )
        ).alias("_carried"),
    )

    continues_group = (F.col("_range") == F.col("_next_range")) & (
        group_key == F.col("_group")
    )
    return ranges.join(F.broadcast(carry_over), continues_group, "left").select(
        *df.columns,
        *(combine(F.col(name), F.col("_carried")[name]).alias(name) for name in values),
    )
