"""Pareto cutoff: find the suppliers that make up the top 90% of an amount or row count.

Suppliers are sorted by exact weight descending, then by name. Each share is a percentage of the total, rounded half to
even. A supplier is kept if its share is positive and the running sum of rounded shares, including its own, is within
the threshold. The supplier that crosses the threshold is therefore excluded.

A null name counts towards the total but is never kept. Negative weights offset positive ones, and no suppliers are kept
if the total is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import ratio, scaled_percentage, total
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import with_running_sums
from spendloom.sources.workspace import materialize_with_metrics, materialize_if_large

# The cumulative share cutoff in percent, and the number of decimal places that shares are rounded to.
THRESHOLD = 90
DIGITS = 4


def weigh_by_amount(
    df: DataFrame, key_col: str, amount_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the amount per key as ``weight``. Null keys are aggregated into their own row."""
    return df.groupBy(*group_cols, key_col).agg(total(amount_col).alias("weight"))


def weigh_by_count(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per key as ``weight``. Null keys are excluded."""
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(*group_cols, key_col)
        .agg(F.count("*").alias("weight"))
    )


def apply_pareto_cutoff(
    weights: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = THRESHOLD,
    digits: int = DIGITS,
) -> DataFrame:
    """Return the rows of ``weights`` within each group's cutoff, with ``share`` and ``running_share``.

    Suppliers with the same rounded share form a level, and levels follow the supplier sort order. Each level is summed
    in its own window partition, offset by the total of the preceding levels. Both steps are small: at four digits,
    shares add up to a million units, which allows about 1,400 levels, and zero shares are filtered out.
    """
    weight = F.col("weight")
    group_total = F.col("_whole")
    may_be_nonzero = F.abs(
        ratio(F.when(F.col(key_col).isNotNull(), weight), group_total)
    ) > 0.49 / 10 ** (digits + 2)
    shares = (
        _with_group_total(weights, group_cols)
        .filter(may_be_nonzero)
        .withColumn("_units", scaled_percentage(weight, group_total, digits))
        .withColumn("_level", F.abs("_units") * F.signum(weight).cast("int"))
    )

    levels = shares.groupBy(*group_cols, "_level").agg(F.sum("_units").alias("_units"))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("_level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    level_offsets = levels.withColumn("_units", F.sum("_units").over(preceding_window))

    # Each level's offset is a row with a null key and weight, so it sorts before the level's suppliers.
    level_window = Window.partitionBy(*group_cols, "_level").orderBy(
        F.desc_nulls_first("weight"), key_col
    )
    running_sum = F.sum("_units").over(
        level_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    running_shares = shares.unionByName(
        level_offsets, allowMissingColumns=True
    ).withColumn("_running", running_sum)
    ranked = running_shares.select(*weights.columns, *_as_percentages(digits))
    return ranked.filter(F.col(key_col).isNotNull() & _is_within_cutoff(threshold))


def rank(
    weights: DataFrame, key_col: str, threshold: float = THRESHOLD, digits: int = DIGITS
) -> DataFrame:
    """Return all rows with a non-null key, adding ``position``, ``share``, ``running_share`` and a ``kept`` flag."""
    non_null_weights = _with_group_total(weights, ()).filter(F.col(key_col).isNotNull())
    shares = non_null_weights.withColumn(
        "_units", scaled_percentage(F.col("weight"), F.col("_whole"), digits)
    )
    sums = {"position": F.lit(1), "_running": F.col("_units")}
    ranked = with_running_sums(shares, [], [F.desc("weight"), key_col], sums)
    return ranked.select(
        *weights.columns, "position", *_as_percentages(digits)
    ).withColumn("kept", _is_within_cutoff(threshold))


def filter_to_top_keys(
    df: DataFrame, top_keys: DataFrame, key_col: str, share_col: str
) -> DataFrame:
    """Filter ``df`` to the suppliers in ``top_keys``, adding each supplier's share as ``share_col``."""
    return lookup(
        df,
        materialize_if_large(top_keys.select(key_col, F.col("share").alias(share_col))),
        [key_col],
        "inner",
    )


def _with_group_total(weights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's total as ``_whole``. A global total is observed while materializing and added as a literal."""
    total_weight = F.sum("weight")
    if group_cols:
        weights = materialize_if_large(weights)
        group_totals = materialize_if_large(
            weights.groupBy(*group_cols).agg(total_weight.alias("_whole"))
        )
        return lookup(weights, group_totals, group_cols, "inner", null_safe=True)
    weights, metrics = materialize_with_metrics(weights, whole=total_weight)
    return weights.withColumn("_whole", F.lit(metrics.whole).cast("decimal(38,6)"))


def _as_percentages(digits: int) -> list[Column]:
    unit_cols = {"share": "_units", "running_share": "_running"}
    return [
        (F.col(column).cast("double") / 10**digits).alias(name)
        for name, column in unit_cols.items()
    ]


def _is_within_cutoff(threshold: float) -> Column:
    return F.coalesce(
        (F.col("share") > 0) & (F.col("running_share") <= threshold), F.lit(False)
    )
