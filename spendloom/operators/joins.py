"""Skew-resistant joins. The decision to broadcast a side is left to Spark.

When a key has few matches, a task's work is proportional to its input size, and adaptive query execution (AQE) splits
the skewed partitions. It does so only if the join itself shuffles both sides. Comparing keys with ``<=>`` ensures that,
because Spark then can't reuse the partitioning of an aggregate.

When a key has many rows on several sides, a small input can produce a huge Cartesian product. Such a key is split into
a grid of tiles with one axis per side (Afrati and Ullman, 2010). Each row is assigned one salt on its own axis and
replicated along all the others, so every combination of rows lands in exactly one tile. Intermediate join results are
never shuffled.

Choosing a plan requires a small statistics job over the right-side tables. The ``prepare`` functions run it without the
left side, so it can run concurrently with the jobs that produce that side.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from math import prod
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.functions.nulls import all_not_null
from spendloom.operators.bloom import BloomFilter
from spendloom.operators.skew import approx_top_keys
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import (
    is_small,
    materialize,
    materialize_with_metrics,
    has_small_inputs,
    shuffle_partitions,
)

Transform = Callable[[DataFrame], DataFrame]

FEW_MATCHES = 64

# Spark decides to broadcast based on compressed size, which greatly underestimates repetitive data. Limit the row count
# and the in-memory size as well.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20

# Tiles are hash-partitioned, so one task may get several. Making them smaller than a task's share balances the load.
TILES_PER_TASK = 4
SMALLEST_TILE = 20_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``table`` that has one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``condition`` is an additional join predicate, and
    ``null_safe`` lets null keys match each other. The two DataFrames must share no column names besides ``keys``.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    table = (
        table if null_safe else table.filter(all_not_null(*keys))
    ).withColumnsRenamed(right_keys)
    keys_match = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return rows.join(
        table, keys_match if condition is None else keys_match & condition, how
    ).drop(*right_keys.values())


def with_join_hint(table: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow ``table`` if its maximum row count ``rows`` is small, else a sort-merge join."""
    return table.hint("broadcast" if rows <= MAX_BROADCAST_ROWS else "merge")


def fan_out(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sieve: bool = False,
) -> DataFrame:
    """Perform a ``left`` or ``inner`` join in which either side, or both, may be heavily skewed.

    Key frequencies in ``table`` are estimated first. Keys in ``rows`` are counted only if some key has a high fan-out.

    Use ``sieve`` when ``rows`` is cheap to scan twice and has many unmatched rows. If the table can't be broadcast, a
    Bloom filter of its keys is broadcast instead, and only the rows that pass it are shuffled.
    """
    return prepare_skew_join(table, keys, how, null_safe=null_safe, sieve=sieve)(rows)


def prepare_skew_join(
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    sieve: bool = False,
) -> Transform:
    """Eagerly collect statistics on ``table`` and return a transform that applies :func:`fan_out`."""
    table = table if null_safe else table.filter(all_not_null(*keys))
    ((top_keys, *size),) = table.select(
        approx_top_keys(table, keys, 1), F.count("*"), total(_estimate_row_bytes(table))
    ).collect()
    max_fan_out = sum(count for _, count in top_keys)
    if not sieve or (is_small(table) and _can_broadcast(*size)):
        return lambda rows: _join(
            rows, [_hint_merge_if_large(table, *size)], keys, how, max_fan_out
        )
    bloom_filter = BloomFilter(table, keys, size[0])

    def join_with_bloom_filter(rows: DataFrame) -> DataFrame:
        candidates, unmatched = bloom_filter.split(rows)
        joined = _join(candidates, [table.hint("merge")], keys, how, max_fan_out)
        return union_by_name([joined, unmatched]) if how == "left" else joined

    return join_with_bloom_filter


def skew_join_all(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Apply :func:`fan_out` to several tables on the same keys, returning every combination of each row's matches.

    Moderate per-table counts can multiply into a huge fan-out, so the tables' keys are counted exactly.
    """
    return prepare_skew_join_all(tables, keys, how, null_safe=null_safe)(rows)


def prepare_skew_join_all(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> Transform:
    """Eagerly collect statistics on ``tables`` and return a transform that applies :func:`skew_join_all`."""
    tables = [
        table if null_safe else table.filter(all_not_null(*keys)) for table in tables
    ]
    key_stats, counts = _compute_key_stats(tables, keys)
    sizes = (
        F.struct(total(f"_rows_{side}"), total(f"_bytes_{side}"))
        for side in range(len(tables))
    )
    ((max_fan_out, *sizes),) = key_stats.select(
        F.zeroifnull(F.max(prod(counts))), *sizes
    ).collect()
    hinted_tables = [
        _hint_merge_if_large(table, *size) for table, size in zip(tables, sizes)
    ]
    return lambda rows: _join(rows, hinted_tables, keys, how, max_fan_out)


def _join(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    max_fan_out: float,
) -> DataFrame:
    """Join the tables, tiling skewed keys if needed. ``max_fan_out`` is the maximum output rows per input row."""
    if max_fan_out > FEW_MATCHES:
        rows = rows if has_small_inputs(rows) else _with_row_position(rows)
        if (grids := _plan_tile_grids([rows, *tables], keys)) is not None:
            return _tiled_join([rows, *tables], keys, how, grids)
        rows = rows.drop("_position")
    for table in tables:
        rows = lookup(rows, table, keys, how, null_safe=True)
    return rows


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in bytes. Return 0 to skip the read if the table's files are too large to broadcast."""
    if not is_small(table):
        return F.lit(0)
    variable_width_cols = (
        name
        for name, dtype in table.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    )
    lengths = (
        f"zeroifnull(octet_length(string(`{name}`)))" for name in variable_width_cols
    )
    return F.expr(" + ".join([f"{8 * len(table.columns)}L", *lengths]))


def _can_broadcast(n_rows: int, n_bytes: int) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def _hint_merge_if_large(table: DataFrame, n_rows: int, n_bytes: int) -> DataFrame:
    return table if _can_broadcast(n_rows, n_bytes) else table.hint("merge")


def _compute_key_stats(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return per-key ``_rows_N`` and ``_bytes_N`` for each side, and the row count columns clamped to at least 1."""
    stat_cols = [
        f"_{metric}_{side}"
        for side in range(len(sides))
        for metric in ("rows", "bytes")
    ]
    row_stats = union_by_name(
        df.select(
            *keys,
            F.lit(1).alias(f"_rows_{side}"),
            _estimate_row_bytes(df).alias(f"_bytes_{side}"),
        )
        for side, df in enumerate(sides)
    )
    factors = [F.expr(f"greatest(_rows_{side}, 1D)") for side in range(len(sides))]
    return (
        row_stats.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in stat_cols)),
        factors,
    )


def _plan_tile_grids(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame | None:
    """Return the salt count per axis (``_lines``) for keys whose output exceeds one tile, or None if there are none.

    Replication is minimal when a tile takes the same number of rows from each side, or all rows of a smaller side.

    Regardless of data size, there are fewer such keys than ``TILES_PER_TASK`` times the number of shuffle partitions,
    so the grids are safe to broadcast.
    """
    key_stats, counts = _compute_key_stats(sides, keys)
    key_counts = key_stats.select(
        *keys, F.array(*counts).alias("_counts"), prod(counts).alias("_yield")
    )
    key_counts, metrics = materialize_with_metrics(
        key_counts, whole=total("_yield"), most=F.zeroifnull(F.max("_yield"))
    )
    tile_size = max(
        metrics.whole / (TILES_PER_TASK * shuffle_partitions(key_counts)), SMALLEST_TILE
    )
    if metrics.most <= tile_size:
        return None

    # If only the n largest sides are split, the tile edge is the nth root of (product of their counts / tile count).
    sorted_counts = (F.sort_array("_counts", asc=False)[i] for i in range(len(sides)))
    edges = (
        F.pow(product * tile_size / F.col("_yield"), 1 / n)
        for n, product in enumerate(accumulate(sorted_counts, mul), 1)
    )
    skewed_keys = key_counts.filter(F.col("_yield") > tile_size).withColumn(
        "_edge", F.greatest(*edges)
    )
    return skewed_keys.select(
        *keys, F.expr("transform(_counts, count -> int(ceil(count / _edge))) AS _lines")
    )


def _tiled_join(
    sides: Sequence[DataFrame], keys: Sequence[str], how: str, grids: DataFrame
) -> DataFrame:
    salt_counts = [
        F.coalesce(F.col("_lines")[axis], F.lit(1)) for axis in range(len(sides))
    ]
    joined, *tables = (
        _tile(side, keys, grids, salt_counts, axis) for axis, side in enumerate(sides)
    )
    for table, salt_count in zip(tables, salt_counts[1:]):
        flagged = table.drop(*keys, "_lines").withColumn("_matched", F.lit(True))
        # A side is salted only if it has the key, so a replica that hits an empty salt bucket isn't really unmatched.
        is_valid = F.col("_matched") | (salt_count == 1)
        joined = (
            joined.join(flagged.hint("merge"), "_tile", how)
            .filter(is_valid)
            .drop("_matched")
        )
    return joined.drop("_tile", "_lines")


def _tile(
    side: DataFrame,
    keys: Sequence[str],
    grids: DataFrame,
    lines: Sequence[Column],
    own_axis: int,
) -> DataFrame:
    """Assign each row one salt on ``own_axis`` and replicate it across all salts of the other axes."""
    salted = lookup(_with_row_position(side), F.broadcast(grids), keys, null_safe=True)
    salt_cols = [f"_line_{axis}" for axis in range(len(lines))]
    for axis, (salt_col, count) in enumerate(zip(salt_cols, lines)):
        all_salts = F.explode(F.sequence(F.lit(0), count - 1))
        salted = salted.withColumn(
            salt_col,
            (F.col("_position") % count).cast("int") if axis == own_axis else all_salts,
        )
    # AQE would coalesce the tiles because they are small in bytes, unless the join can reuse an explicit partitioning.
    # That requires the tile column to have the same type on all sides, including field nullability.
    tile_key = F.struct(
        *keys,
        *(F.coalesce(salt_col, F.lit(0)).alias(salt_col) for salt_col in salt_cols),
    )
    return (
        salted.withColumn("_tile", tile_key)
        .drop("_position", *salt_cols)
        .repartition(shuffle_partitions(side), "_tile")
    )


def _with_row_position(side: DataFrame) -> DataFrame:
    """Add ``_position`` so duplicate rows can be salted. It is materialized so task retries assign the same salts."""
    if "_position" in side.columns:
        return side
    return materialize(
        side.withColumn(
            "_position",
            F.monotonically_increasing_id() % 2**33 + F.spark_partition_id(),
        )
    )
