"""Similarity joins and fuzzy text matching without an all-pairs comparison."""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import total
from spendloom.functions.names import trigrams
from spendloom.operators import gram_buckets
from spendloom.operators.gram_buckets import (
    FINGERPRINTS,
    MAX_SIGNATURE_GRAMS,
    GramBuckets,
)
from spendloom.operators.joins import TILES_PER_TASK, fan_out, lookup
from spendloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)

LARGE_BUCKET_THRESHOLD = 500
# Approximate number of grams a task processes at once when generating pairs. Larger buckets are split into such pages.
PAGE_GRAMS = 1 << 21

# Pickle the helper module by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(gram_buckets)


def find_similar_pairs(
    texts: DataFrame,
    threshold: float,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find all pairs of the distinct values in ``text`` with a trigram Jaccard ``similarity`` of at least ``threshold``.

    The result, ``text_a, text_b, similarity``, is exact and contains each pair once.

    This uses prefix filtering. Each text's grams are sorted rarest first. Two similar texts must share one of their
    first few grams, so each text is assigned to a bucket for every gram that could be the first shared one. Only these
    entries are shuffled, and their number per text is independent of the dataset size. A task subdivides a large bucket
    by the gram that could be the second shared one, and so on. Within a bucket, set sizes and a 128-bit fingerprint
    prune nearly all false positives before they leave the task.
    """
    min_similarity = Fraction(str(threshold))
    gram_sets = _build_gram_sets(texts)
    pairs = materialize(
        _candidate_pairs(
            _build_bucket_entries(gram_sets, min_similarity),
            min_similarity,
            large_bucket_threshold,
        )
    )
    for side in ("a", "b"):
        grams = gram_sets.select(
            F.col("text").alias(f"text_{side}"), F.col("grams").alias(f"grams_{side}")
        )
        pairs = lookup(pairs, grams, [f"text_{side}"], "inner")
    intersection_size = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = (intersection_size / _union_size(intersection_size)).alias(
        "similarity"
    )
    return pairs.filter(_meets_threshold(intersection_size, min_similarity)).select(
        "text_a", "text_b", similarity
    )


def _union_size(intersection_size: Column) -> Column:
    return F.col("size_a") + F.col("size_b") - intersection_size


def _meets_threshold(intersection_size: Column, min_similarity: Fraction) -> Column:
    """Check whether a pair reaches ``min_similarity``. Cross-multiplying avoids division, so the boundary is exact."""
    return (
        intersection_size * min_similarity.denominator
        >= _union_size(intersection_size) * min_similarity.numerator
    )


def _candidate_pairs(
    entries: DataFrame, min_similarity: Fraction, large_bucket_threshold: int
) -> DataFrame:
    """Return the pairs that share a bucket and pass two upper-bound checks on gram overlap. The smaller is ``a``."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from GramBuckets(
            pa.Table.from_batches(batches), min_similarity, large_bucket_threshold
        ).candidates()

    bucket_loads = entries.groupBy("bucket").agg(
        (F.sum(F.size("rarest")) / PAGE_GRAMS).alias("load")
    )
    bucket_loads, metrics = materialize_with_metrics(
        bucket_loads, pages=total(F.col("load") * F.ceil("load"))
    )
    # Each of these buckets holds millions of grams, so there are few enough to broadcast.
    oversized_buckets = F.broadcast(
        bucket_loads.filter("load > 1").select("bucket", F.ceil("load").alias("pages"))
    )
    n_pages = F.coalesce("pages", F.lit(1))
    own_page = F.pmod(F.xxhash64("text"), n_pages)
    other_page = F.col("other_page")
    # Create a separate bucket for each pair of pages in an oversized bucket.
    paged = entries.join(oversized_buckets, "bucket", "left").withColumn(
        "other_page", F.explode(F.sequence(F.lit(0), n_pages - 1))
    )
    paged = paged.withColumn(
        "bucket",
        F.xxhash64(
            "bucket", F.least(own_page, other_page), F.greatest(own_page, other_page)
        ),
    )

    n_partitions = max(shuffle_partitions(entries), int(metrics.pages))
    with_group = paged.withColumn(
        "group", F.pmod("bucket", F.lit(TILES_PER_TASK * n_partitions))
    ).drop("pages", "other_page")
    groups = with_group.repartition(n_partitions, "group").groupBy("group")
    pairs = groups.applyInArrow(
        generate_pairs, "text_a string, text_b string, size_a bigint, size_b bigint"
    )
    return pairs.filter("text_a != text_b").distinct()


def _build_gram_sets(texts: DataFrame) -> DataFrame:
    """Return each text's ``grams`` sorted rarest first, their count, and XOR fingerprints with one bit flip per gram."""
    grams = _repartition_distinct(texts).select(
        "text", F.explode(trigrams(F.col("text"))).alias("gram")
    )
    frequencies = materialize(grams.groupBy("gram").count())
    bit_index = F.pmod(F.xxhash64("gram"), F.lit(64 * len(FINGERPRINTS))).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    fingerprints = [
        F.bit_xor(
            F.when(F.floor(bit_index / 64) == word_index, bit_mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(FINGERPRINTS)
    ]
    sorted_grams = F.sort_array(F.collect_list(F.struct("count", "gram")))[
        "gram"
    ].alias("grams")
    with_frequency = lookup(grams, frequencies, ["gram"], "inner")
    return materialize(
        with_frequency.groupBy("text").agg(
            sorted_grams, F.count("*").cast("int").alias("size"), *fingerprints
        )
    )


def _build_bucket_entries(gram_sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return one row per text and ``bucket``, with the number of grams that precede the bucket's gram in ``skipped``.

    ``spare`` is the maximum number of grams a similar text may lack. ``rarest`` holds the gram hashes used for bucketing.
    """
    max_distance = 1 - min_similarity
    gram_sets = gram_sets.withColumn(
        "spare",
        F.floor(F.col("size") * max_distance.numerator / max_distance.denominator).cast(
            "int"
        ),
    )
    prefix_hashes = F.transform(
        F.slice("grams", 1, F.col("spare") + MAX_SIGNATURE_GRAMS),
        lambda gram: F.hash(gram),
    )
    prefixes = materialize(
        gram_sets.select(
            "text", "size", "spare", *FINGERPRINTS, prefix_hashes.alias("rarest")
        )
    )
    return prefixes.select(
        "*",
        F.posexplode(F.slice("rarest", 1, F.col("spare") + 1)).alias(
            "skipped", "bucket"
        ),
    )


def find_fuzzy_matches(texts: DataFrame, known_texts: DataFrame) -> DataFrame:
    """Match distinct values of ``text`` to distinct values of ``known``, recording the matching ``rule``.

    ``same``: they are equal. ``typo``: deleting one character from either or both makes them equal, which covers a
    deletion, insertion, substitution or transposition. ``short``: the text is a prefix of the known value that includes
    at least its first word. ``long``: the text is the known value followed by additional words.

    Each side is exploded into blocking keys, which are then equi-joined. Distinct texts share a key only if they differ
    by a single character or the key is one of the texts in full, so the number of pairs stays small. A common first
    word is still a hot key shared by many texts, so it is spread across tasks.
    """
    text, known = F.col("text"), F.col("known")
    probes = _explode_keys(
        texts,
        _deletion_keys(text),
        _exact_key(text, "short"),
        _prefix_keys(text, "long", whole_words=True),
    )
    index = _explode_keys(
        known_texts,
        _deletion_keys(known),
        _exact_key(known, "long"),
        _prefix_keys(known, "short"),
    )
    rule = (
        F.when(text == known, "same")
        .when(known.startswith(text), "short")
        .when(text.startswith(F.concat(known, F.lit(" "))), "long")
        .when(F.levenshtein(text, known, 2) >= 0, "typo")
    )
    pairs = fan_out(probes, index, ["key"], "inner").select("text", "known").distinct()
    return pairs.withColumn("rule", rule).filter(F.col("rule").isNotNull())


def _explode_keys(texts: DataFrame, *keys: Column) -> DataFrame:
    """Return one row per text and ``key``, materialized because Spark's size estimate would ignore the explode."""
    return materialize(
        _repartition_distinct(texts).withColumn(
            "key", F.explode(F.array_distinct(F.concat(*keys)))
        )
    )


def _exact_key(text: Column, rule: str) -> Column:
    return F.array(F.xxhash64(F.lit(rule), text))


def _deletion_keys(text: Column) -> Column:
    """Build keys for the text itself and for each of its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(
        positions, lambda position: F.xxhash64(F.overlay(text, F.lit(""), position, 1))
    )


def _prefix_keys(text: Column, rule: str, whole_words: bool = False) -> Column:
    """Build a key for each prefix that includes the first word. ``whole_words`` keeps only those followed by a space."""
    ends = F.sequence(F.length(F.substring_index(text, " ", 1)), F.length(text))
    if whole_words:
        ends = F.filter(ends, lambda end: F.substring(text, end + 1, 1) == " ")
    return F.transform(ends, lambda end: F.xxhash64(F.lit(rule), F.left(text, end)))


def _repartition_distinct(texts: DataFrame) -> DataFrame:
    """Repartition already distinct texts across all tasks. The input is small, but each text explodes into many rows."""
    return texts.repartition(shuffle_partitions(texts), F.xxhash64(*texts.columns))
