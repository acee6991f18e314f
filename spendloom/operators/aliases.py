"""Map supplier name variations to canonical names.

Matching is exact, including case and whitespace, and is not transitive. Names without an alias are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.nulls import all_not_null
from spendloom.operators.joins import Transform, fan_out, lookup, prepare_skew_join


def usable_aliases(aliases: DataFrame) -> DataFrame:
    """Return the alias rows where both names are non-null, keeping duplicates."""
    return aliases.filter(all_not_null("org_name_variation", "org_name"))


def alias_pairs(aliases: DataFrame) -> DataFrame:
    """The distinct usable pairs of ``org_name_variation`` and ``org_name``."""
    return usable_aliases(aliases).select("org_name_variation", "org_name").distinct()


def join_aliases(
    df: DataFrame, aliases: DataFrame, name_col: str, sieve: bool = False
) -> DataFrame:
    """Left join the aliases on ``name_col`` to add ``org_name``: one row per match, or one with null if unmatched.

    With ``sieve``, unmatched rows skip the shuffle even if the alias table is too large to broadcast.
    """
    return fan_out(df, _build_alias_lookup(aliases, name_col), [name_col], sieve=sieve)


def normalize_names(
    df: DataFrame,
    aliases: DataFrame,
    name_col: str,
    output_col: str | None = None,
    sieve: bool = False,
) -> DataFrame:
    """Write the canonical name to ``output_col`` (default ``name_col``). Rows matching several alias rows fan out."""
    return prepare_normalization(aliases, name_col, output_col, sieve)(df)


def prepare_normalization(
    aliases: DataFrame,
    name_col: str,
    output_col: str | None = None,
    sieve: bool = False,
) -> Transform:
    """Eagerly compute alias statistics and return a reusable transform that applies :func:`normalize_names`."""
    join = prepare_skew_join(
        _build_alias_lookup(aliases, name_col), [name_col], sieve=sieve
    )
    return (
        lambda df: join(df)
        .withColumn(output_col or name_col, F.coalesce("org_name", name_col))
        .drop("org_name")
    )


def normalize_names_once(
    df: DataFrame, aliases: DataFrame, name_col: str, output_col: str | None = None
) -> DataFrame:
    """Like :func:`normalize_names`, but use only the minimum canonical name per variation, so totals are preserved."""
    by_variation = usable_aliases(aliases).groupBy(
        F.col("org_name_variation").alias(name_col)
    )
    joined = lookup(
        df, by_variation.agg(F.min("org_name").alias("org_name")), [name_col]
    )
    return joined.withColumn(
        output_col or name_col, F.coalesce("org_name", name_col)
    ).drop("org_name")


def aggregate_by_canonical_name(
    df: DataFrame,
    aliases: DataFrame,
    name_col: str,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate ``df`` by ``group_cols`` and canonical name, as resolved by :func:`normalize_names_once`.

    ``agg_exprs`` must preserve the input schema, as they are applied twice. Rows are pre-aggregated by name variation,
    so only the partial aggregates are shuffled for the alias join.
    """
    pre_aggregated = df.groupBy(*group_cols, name_col).agg(*agg_exprs)
    return (
        normalize_names_once(pre_aggregated, aliases, name_col)
        .groupBy(*group_cols, name_col)
        .agg(*agg_exprs)
    )


def flag_canonical_names(
    df: DataFrame,
    aliases: DataFrame,
    name_col: str,
    flag_col: str = "is_normalized",
    partitioned: bool = False,
) -> DataFrame:
    """Add ``flag_col``, true if ``name_col`` holds a canonical name, whether normalized or entered that way.

    Set ``partitioned`` if ``df`` is already partitioned by name. The join then reuses that partitioning, and
    ``name_col`` becomes the first column.
    """
    canonical = (
        usable_aliases(aliases)
        .select(F.col("org_name").alias(name_col), F.lit(True).alias(flag_col))
        .distinct()
    )
    joined = (
        df.join(canonical, name_col, "left")
        if partitioned
        else lookup(df, canonical, [name_col])
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def _build_alias_lookup(aliases: DataFrame, name_col: str) -> DataFrame:
    return usable_aliases(aliases).select(
        F.col("org_name_variation").alias(name_col), "org_name"
    )
