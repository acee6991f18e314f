"""Find and remove benchmark text using one FM-index per shard of the training corpus.

Each task splits its documents into shards of a few megabytes, indexes each shard once, and searches it for every
window of every benchmark block. Documents are never shuffled, and matching compares words rather than hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from spendloom.llm.fm_index import FmIndex
from spendloom.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans_batch, remove_spans
from spendloom.llm.sparse import SparseRows
from spendloom.llm.tasks import with_text_columns
from spendloom.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from spendloom.sources.workspace import materialize_with_metrics

# Every shard is searched for the whole benchmark, so shard size scales with benchmark size, capped by task memory.
SMALLEST_SHARD_BYTES = 2 << 20
LARGEST_SHARD_BYTES = 8 << 20
# The benchmark is encoded and broadcast in blocks. A worker holds blocks for at most RESIDENT_BYTES of it at a time.
BENCHMARK_BLOCK_BYTES = 16 << 20
RESIDENT_BYTES = 256 << 20

# Shard symbols: 1 terminates a document so that matches cannot cross document boundaries, and word ids start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class Phrases:
    """A tokenized benchmark block to split into windows. Item ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    item_ids: pa.Array
    window: int

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "Phrases":
        words = Words.of(benchmark["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        codes, vocabulary = words.encoded()
        return cls(
            vocabulary,
            codes,
            words.bounds,
            benchmark["item_id"].combine_chunks(),
            window,
        )

    def windows(
        self, is_known: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and item index of every window that contains only known words."""
        continues_run = np.append(is_known, False) & np.append(False, is_known)
        continues_run[self.bounds] = False
        run_starts = np.flatnonzero(is_known & ~continues_run[:-1])
        run_stops = np.flatnonzero(is_known & ~continues_run[1:]) + 1
        item_indices = np.searchsorted(self.bounds, run_starts, side="right") - 1
        window_sizes = np.minimum(np.diff(self.bounds), self.window)[item_indices]
        windows_per_run = np.maximum(run_stops - run_starts - window_sizes + 1, 0)
        starts = concat_ranges(run_starts, windows_per_run)
        return (
            starts,
            starts + np.repeat(window_sizes, windows_per_run),
            np.repeat(item_indices, windows_per_run),
        )


def find_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int | None = None,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    resident_bytes: int = RESIDENT_BYTES,
    cut: bool = False,
) -> DataFrame:
    """Add or replace ``n_words``, ``hit_spans`` (merged word spans) and ``item_ids`` (matched ids as sorted strings).

    A hit is any occurrence of ``window`` consecutive words of a benchmark item, or of the whole item if it is shorter.
    Words are runs of digits, letters and non-ASCII characters, case-insensitive for A to Z. A null text in either table
    has no words. A duplicate ``item_id`` is listed once, and an item with a null id matches but is not listed. Every
    document row gets its own result, and either table may be empty. A long text is indexed as overlapping shards.

    With ``cut``, the same pass also removes the hits from ``text`` and returns the columns of
    :func:`~spendloom.llm.spans.remove_spans` instead of ``hit_spans``. The words around a removed span may form a new
    hit, so the remaining text is searched again until no hits remain.

    The documents are read once. Only a benchmark exceeding ``resident_bytes`` needs more passes, each materialized.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    items, metrics = materialize_with_metrics(
        items, size=F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    )
    benchmark_bytes = metrics.size or 0
    sc = documents.sparkSession.sparkContext
    shard_bytes = shard_bytes or min(
        max(benchmark_bytes, SMALLEST_SHARD_BYTES), LARGEST_SHARD_BYTES
    )
    n_passes = benchmark_bytes // resident_bytes + 1
    n_blocks = max(benchmark_bytes // block_bytes + 1, n_passes)

    def broadcast_blocks(pass_index: int) -> list[Broadcast]:
        block_id = F.pmod(F.xxhash64("*"), F.lit(n_blocks))
        tables = (
            items.filter(block_id == i).toArrow()
            for i in range(pass_index, n_blocks, n_passes)
        )
        return [sc.broadcast(Phrases.of(table, window)) for table in tables]

    def run_all_passes(annotated: DataFrame, previous_hit_words: int = 0) -> DataFrame:
        for blocks in map(broadcast_blocks, range(n_passes)):
            with_hits = _add_hits(annotated, blocks, shard_bytes, repeat=cut, cut=False)
            annotated, pass_metrics = materialize_with_metrics(
                with_hits, hit=F.zeroifnull(F.sum(count_span_words("hit_spans")))
            )
            for block in blocks:
                block.destroy()
        return (
            run_all_passes(annotated, pass_metrics.hit)
            if cut and pass_metrics.hit > previous_hit_words
            else annotated
        )

    annotated = documents.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    if n_passes == 1:
        annotated = _add_hits(
            annotated, broadcast_blocks(0), shard_bytes, repeat=cut, cut=cut
        )
    else:
        annotated = run_all_passes(annotated)
        annotated = (
            remove_spans(annotated, "hit_spans", ALPHANUMERIC) if cut else annotated
        )
    result = annotated.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )
    return result.drop("hit_spans") if cut else result


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the hits found by :func:`find_benchmark_spans` from each document's ``text`` until none remain."""
    return find_benchmark_spans(documents, benchmark, window, cut=True)


def count_span_words(spans_col: str) -> Column:
    """Count the words covered by a column of disjoint spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def search_shards(
    symbols: np.ndarray,
    vocabulary: pa.Array,
    blocks: Sequence[Phrases],
    shard_words: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """For each shard and block, yield the match starts and stops, then parallel arrays of offsets and item ids.

    Each offset points into a document that matches the corresponding item.
    """
    for shard_start in range(0, len(symbols), shard_words):
        shard = symbols[shard_start : shard_start + shard_words + blocks[0].window - 1]
        index = FmIndex(shard)
        doc_starts = np.append(0, np.flatnonzero(shard == _SEPARATOR) + 1)
        in_shard = np.bincount(shard, minlength=len(vocabulary) + _FIRST_WORD) > 0
        for phrases in blocks:
            code_to_symbol = (
                pc.index_in(phrases.vocabulary, vocabulary)
                .fill_null(-_FIRST_WORD)
                .to_numpy()
                + _FIRST_WORD
            )
            starts, stops, item_indices = phrases.windows(
                in_shard[code_to_symbol][phrases.codes]
            )
            first_rows, counts = index.search(
                code_to_symbol[phrases.codes], starts, stops
            )

            # Deduplicate phrases shared by several items so that each is located only once.
            matches = np.column_stack([first_rows, counts, stops - starts])[counts > 0]
            unique_matches, match_to_phrase = np.unique(
                matches, axis=0, return_inverse=True
            )
            items_by_phrase = SparseRows.counted(
                len(unique_matches), match_to_phrase.ravel(), item_indices[counts > 0]
            )
            first_rows, counts, lengths = unique_matches.T
            positions = index.locate(concat_ranges(first_rows, counts))
            phrase_indices = parent_indices(counts)

            doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
            phrases_by_doc = SparseRows.counted(
                len(doc_starts), doc_indices, phrase_indices
            )
            matched_items = items_by_phrase.take(phrases_by_doc.columns)
            items_by_doc = SparseRows.counted(
                len(doc_starts),
                phrases_by_doc.rows[matched_items.rows],
                matched_items.columns,
            )
            offsets = (
                shard_start + positions,
                shard_start + positions + lengths[phrase_indices],
                shard_start + doc_starts[items_by_doc.rows],
            )
            yield *offsets, phrases.item_ids.take(items_by_doc.columns)


def _find_hits(
    texts: pa.Array,
    spans: pa.ListArray,
    previous_ids: pa.ListArray,
    blocks: Sequence[Phrases],
    shard_words: int,
    repeat: bool,
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Return each text's word count, and its ``spans`` and ``previous_ids`` extended with the hits from ``blocks``."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    codes, vocabulary = words.encoded()
    span_chunks = [words.flat_spans(spans)]
    doc_index_chunks = [parent_indices(previous_ids.value_lengths().to_numpy())]
    id_chunks = [previous_ids.flatten()]
    active = np.arange(len(words), dtype=np.int32)
    covered = np.zeros(len(words), bool)
    while len(active):
        doc_ends = np.searchsorted(active, words.bounds[1:])
        symbols = np.insert(codes[active] + _FIRST_WORD, doc_ends, _SEPARATOR)
        word_indices = np.insert(active, doc_ends, 0)
        for starts, stops, doc_offsets, item_ids in search_shards(
            symbols, vocabulary, blocks, shard_words
        ):
            span_chunks.append(
                words.flat_spans(
                    words.merged_spans(
                        word_indices[starts], word_indices[stops - 1] + 1
                    )
                )
            )
            doc_index_chunks.append(
                np.searchsorted(words.bounds, word_indices[doc_offsets], side="right")
                - 1
            )
            id_chunks.append(item_ids)
        spans = words.merged_spans(*np.hstack(span_chunks))
        if not repeat:
            break
        starts, stops = words.flat_spans(spans)
        hit_indices = concat_ranges(starts, stops - starts)
        has_changed = (
            np.diff(np.searchsorted(hit_indices[~covered[hit_indices]], words.bounds))
            > 0
        )
        covered[hit_indices] = True
        active = np.flatnonzero(np.repeat(has_changed, words.counts) & ~covered)
    doc_indices = np.concatenate(doc_index_chunks)
    ids_by_doc = pa.concat_arrays(id_chunks).take(np.argsort(doc_indices))
    return (
        words.counts,
        spans,
        to_list_array(
            ids_by_doc,
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
        ),
    )


def _add_hits(
    annotated: DataFrame,
    blocks: Sequence[Broadcast],
    shard_bytes: int,
    repeat: bool,
    cut: bool,
) -> DataFrame:
    def search_batch(texts: pa.Array, *previous_hits: pa.ListArray) -> list:
        n_words, spans, item_ids = _find_hits(
            texts,
            *previous_hits,
            [block.value for block in blocks],
            shard_bytes // 4,
            repeat,
        )
        return [
            *(
                remove_spans_batch(texts, spans, ALPHANUMERIC)
                if cut
                else [n_words, spans]
            ),
            item_ids,
        ]

    schema = SPAN_REMOVAL_SCHEMA if cut else f"n_words bigint, hit_spans {SPANS_TYPE}"
    input_cols = ["text", "hit_spans", "item_ids"]
    return with_text_columns(
        annotated,
        input_cols,
        f"{schema}, item_ids array<string>",
        search_batch,
        shard_bytes,
    )
