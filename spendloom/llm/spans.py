"""Removal of word spans from documents."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendloom.llm.arrays import segment_sums
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import SPANS_TYPE, Words

SPAN_REMOVAL_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)


def remove_spans(documents: DataFrame, spans_col: str, word_bytes: bytes) -> DataFrame:
    """Remove the possibly overlapping spans in ``spans_col`` from ``text``.

    A span covers the zero-based word range ``[start, stop)``. Separators on both sides are preserved, so neighbouring
    words aren't joined. Texts without spans, including nulls, are unchanged. Adds or replaces ``n_words`` (before
    removal), ``n_removed`` and the merged ``removed_spans``.
    """
    return with_text_columns(
        documents,
        ["text", spans_col],
        SPAN_REMOVAL_SCHEMA,
        lambda *batch: remove_spans_batch(*batch, word_bytes),
    )


def remove_spans_batch(texts: pa.Array, spans: pa.ListArray, word_bytes: bytes) -> list:
    """Compute the ``SPAN_REMOVAL_SCHEMA`` columns of :func:`remove_spans` for one batch."""
    words = Words.of(texts, word_bytes)
    merged = words.merged_spans(*words.flat_spans(spans))
    starts, stops = words.flat_spans(merged)
    cleaned_texts = pc.if_else(texts.is_valid(), words.without(merged), None)
    return [
        cleaned_texts,
        words.counts,
        segment_sums(stops - starts, merged.offsets.to_numpy()),
        merged,
    ]
