"""Bounded, deterministic samples of labelled texts. These are the only data the classifiers collect to the driver."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefilter to this multiple of the sample size before the limit. Otherwise every partition would return a full sample.
OVERSAMPLING_FACTOR = 4


@dataclass(frozen=True)
class SampleSize:
    """Limits on a sample's row count and total text bytes.

    Texts are never truncated, so a text that exceeds the remaining byte budget is skipped.
    """

    rows: int
    text_bytes: int


def sample_by_hash(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``columns``."""
    sample_hash = _uniform_hash(*columns)
    return (
        df.filter(sample_hash * df.count() < OVERSAMPLING_FACTOR * max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def draw_sample(
    examples: DataFrame, size: SampleSize, class_size: Column | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Collect the ``text`` and ``label`` of the distinct examples with the lowest sampling keys, up to ``size``.

    The sampling key (``ticket``) is a hash of the example, so the sample is independent of partitioning and duplicates
    count once. If the input isn't already bounded, pass the number of rows with the same label as ``class_size`` to
    stratify the sample, giving each label an equal share of the rows and bytes. Null text is treated as empty, and rows
    with a null label are dropped.
    """
    sample_hash = _uniform_hash("text", "label")
    candidates = (
        examples.filter(F.col("label").isNotNull())
        .withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn(
            "ticket", sample_hash if class_size is None else sample_hash * class_size
        )
        .filter(F.col("ticket") < OVERSAMPLING_FACTOR * size.rows)
        .select("ticket", F.make_valid_utf8("text").alias("text"), "label")
    )
    stratum = F.lit(0) if class_size is None else F.xxhash64("label")
    text_sizes = candidates.select(
        "ticket", F.octet_length("text").alias("bytes"), stratum.alias("party")
    ).distinct()
    keys = pa.array(
        _select_within_budget(
            text_sizes.orderBy("ticket").limit(size.rows).collect(), size.text_bytes
        ),
        pa.float64(),
    )
    selected_keys = F.broadcast(
        examples.sparkSession.createDataFrame(pa.table({"ticket": keys}))
    )
    sample = (
        candidates.join(selected_keys, "ticket", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("ticket")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def draw_labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, size: SampleSize
) -> tuple[pa.Array, np.ndarray]:
    """Run :func:`draw_sample` with labels from a separate table, joined to the documents on ``doc_id``.

    The labels are first sampled down to ``size.rows``, which bounds the broadcast and avoids shuffling the documents.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sampled_labels = sample_by_hash(
        valid_labels.distinct(), size.rows, "doc_id", "label"
    )
    return draw_sample(
        documents.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        size,
    )


def _select_within_budget(
    candidates: list[tuple[float, int, int]], byte_budget: int
) -> Iterator[float]:
    """Yield the keys of sorted ``key, bytes, stratum`` rows that fit, favouring the stratum with the fewest bytes."""
    queue, bytes_by_stratum = [], Counter()
    for key, n_bytes, stratum in candidates:
        if n_bytes <= byte_budget:
            queue.append((bytes_by_stratum[stratum], key, n_bytes))
            bytes_by_stratum[stratum] += n_bytes
    for _, key, n_bytes in sorted(queue):
        if n_bytes <= byte_budget:
            byte_budget -= n_bytes
            yield key


def _uniform_hash(*columns: str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
