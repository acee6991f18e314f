"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup
from spendloom.sources.workspace import materialize_if_large

# Histogram bins are log-scaled: 1/4096 wide near zero, and 1/4096 of their value at larger magnitudes.
BIN_RESOLUTION = 4096


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    min_count: int = 1,
) -> DataFrame:
    """Return one row per group with at least ``min_count`` non-null values, with a column for each named quantile.

    Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly; decimals stay exact
    for a p of up to four decimal places. A histogram first identifies the bins that contain those positions. Only the
    distinct values in those bins are sorted, so no task ever holds an entire group.
    """
    binned = df.filter(F.col(value_col).isNotNull()).select(
        *group_cols,
        value_col,
        (F.signum(value_col) * F.log1p(F.abs(value_col)) * BIN_RESOLUTION)
        .cast("bigint")
        .alias("_bin")
    )
    positions = {
        name: (F.col("_size") - 1) * F.lit(Decimal(str(p)))
        for name, p in quantiles.items()
    }

    histogram = binned.groupBy(*group_cols, "_bin").count()
    histogram = histogram.withColumns(
        {
            "_first": _count_before(group_cols, "_bin"),
            "_size": F.sum("count").over(Window.partitionBy(*group_cols)),
        }
    )
    start = F.col("_first")
    end = F.col("_first") + F.col("count")
    contains_quantile = reduce(
        or_,
        ((F.ceil(pos) >= start) & (F.floor(pos) < end) for pos in positions.values()),
    )
    target_bins = materialize_if_large(
        histogram.filter(contains_quantile & (F.col("_size") >= min_count)).drop(
            "count"
        )
    )

    candidates = (
        lookup(binned, target_bins, [*group_cols, "_bin"], "inner", null_safe=True)
        .groupBy(*group_cols, "_bin", "_first", "_size", value_col)
        .count()
        .withColumn("_first", start + _count_before([*group_cols, "_bin"], value_col))
    )

    def interpolate(pos: Column) -> Column:
        lower, upper = (
            F.max(F.when(start <= round_fn(pos), F.col(value_col)))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(pos % 1).cast("decimal(5,4)")

    return candidates.groupBy(*group_cols).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def _count_before(group_cols: Sequence[str], order_by: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("count").over(cumulative_window) - F.col("count")
