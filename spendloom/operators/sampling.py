"""Reproducible random samples of an exact size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.joins import lookup
from spendloom.operators.ordered import with_running_sums
from spendloom.operators.repeat import repeat_rows
from spendloom.sources.workspace import materialize

HASH_BIN_BITS = 10


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's n rows without replacement, adding ``stratum_rows`` and ``weight``.

    Each row gets a sampling hash of its values and its index among duplicates, and the lowest hashes are selected.
    The sample therefore depends only on the data and the seed.

    Selection runs on 128-bit row digests. A histogram of the hashes limits ranking to slightly more candidates than
    the sample size, and only about that many full rows are shuffled.
    """
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    digest = F.struct(
        *(
            F.xxhash64(F.lit(f"{half} {seed}"), *hash_inputs).alias(half)
            for half in ("low", "high")
        )
    )
    with_digest = df.withColumn("_digest", digest)
    key_cols = [stratum_col, "_digest"]
    digest_counts = materialize(with_digest.groupBy(*key_cols).count())
    hashes = repeat_rows(digest_counts, F.col("count"), "_copy").withColumn(
        "_ticket", _sampling_hash(F.col("_copy"))
    )

    stratum_window = Window.partitionBy(stratum_col)
    sample_size = F.ceil(F.col("stratum_rows") / one_in)
    bins = hashes.groupBy(
        stratum_col, _hash_bin(F.col("_ticket")).alias("_bin")
    ).count()
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bin")) - F.col(
        "count"
    )
    bins = bins.withColumns(
        {
            "_before": preceding_count,
            "stratum_rows": F.sum("count").over(stratum_window),
        }
    )
    candidate_bins = bins.filter(F.col("_before") < sample_size).groupBy(
        stratum_col, "stratum_rows"
    )
    cutoffs = materialize(candidate_bins.agg(F.max("_bin").alias("_last_bin")))

    def filter_to_candidate_bins(
        entries: DataFrame, sampling_hash: Column
    ) -> DataFrame:
        return lookup(
            entries,
            cutoffs,
            [stratum_col],
            "inner",
            condition=_hash_bin(sampling_hash) <= F.col("_last_bin"),
            null_safe=True,
        )

    candidates = filter_to_candidate_bins(hashes, F.col("_ticket"))
    ranked = with_running_sums(
        candidates, [stratum_col], ["_ticket", "_digest"], {"_rank": F.lit(1)}
    )
    selected_by_digest = ranked.filter(F.col("_rank") <= sample_size).groupBy(
        "_digest", "stratum_rows"
    )
    selected = materialize(
        selected_by_digest.agg(
            F.count("*").alias("_wins"), F.min("_copy").alias("_copy")
        )
    )

    # The first copy's hash can be computed from the row alone. Only the few selected via a later copy need a lookup.
    indexed = lookup(
        with_digest,
        selected.filter("_copy > 1").select("_digest", "_copy"),
        ["_digest"],
    )
    candidate_rows = (
        filter_to_candidate_bins(indexed, _sampling_hash(F.coalesce("_copy", F.lit(1))))
        .select(*with_digest.columns)
        .distinct()
    )
    sample = repeat_rows(
        materialize(candidate_rows.join(selected, "_digest")), F.col("_wins"), "_win"
    )
    return sample.select(
        *df.columns,
        "stratum_rows",
        (F.col("stratum_rows") / sample_size).alias("weight"),
    )


def _sampling_hash(copy_index: Column) -> Column:
    return F.xxhash64("_digest", copy_index.cast("bigint"))


def _hash_bin(sampling_hash: Column) -> Column:
    return F.shiftright(sampling_hash, 64 - HASH_BIN_BITS)
