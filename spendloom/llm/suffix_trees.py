"""Frequent phrase counting with a word-level suffix tree, partitioned as in ERA (Mansour et al., 2011).

The tree is truncated at the maximum phrase length, so each leaf holds a few words and their occurrence count, and a
phrase's count is the sum over the leaves below it. The tree is partitioned vertically, by prefix. A prefix with more
suffixes than the per-task budget is extended by another word, and the remaining prefixes are bin-packed into groups
within that budget. After a single shuffle, each group's subtrees are built independently in one task.

Prefixes are counted and packed by hash bucket, which bounds the plan size regardless of the vocabulary. The subtrees
store the actual words, so all counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    factorize,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    batch_by_size,
)
from spendloom.llm.sparse import SparseRows
from spendloom.llm.tasks import ship_package
from spendloom.llm.words import (
    Words,
    binary_array,
    byte_class,
    flat_bytes,
    hash_each,
    is_in_class,
    iter_text_chunks,
    batch_slices,
)
from spendloom.sources.workspace import shuffle_partitions

# Phrases never span a delimiter. Words are split on delimiters, spaces and tabs.
PHRASE_DELIMITERS = byte_class(rb"[.,;:!?\x0A-\x0D]")
WORD = byte_class(rb"[^.,;:!?\x09-\x0D\x20]")

# Building a group's subtrees takes about 250 bytes per suffix.
GROUP_SUFFIXES, SMALLEST_GROUP = 500_000, 1000
SLICE_BYTES = 1 << 20
BUCKETS_PER_GROUP = 64
FEWEST_BUCKET_BITS = 16
MOST_BUCKET_BITS = 22

_UNPLACED, _LOCAL_GROUPS = -1, 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A block holds leaves of one group and scope: their space-terminated words, and packed arrays with one value per leaf.
# All prefixes in a group have the same number of words.
_LEAF_DTYPES = {"length": np.uint8, "weight": np.int32}
_BLOCK_SCHEMA = "group int, prefix_words int, scope string, words string, length binary, weight binary"
_NODE_SCHEMA = "scope string, phrase string, size bigint, count bigint"


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes. Suffix ``i`` has words ``codes[i : i + lengths[i]]`` and scope ``scopes[scope_codes[i]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    scopes: pa.Array
    scope_codes: np.ndarray


@dataclass(frozen=True)
class Partitioning:
    """``levels[n]`` maps each hash bucket of ``n + 1``-word prefixes to a group. Oversized buckets are unassigned."""

    bits: int
    levels: tuple[np.ndarray, ...] = ()

    def place(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's group, the prefix length used to assign it, and the next buckets of unassigned suffixes."""
        hashes = hash_each(suffixes.vocabulary)
        pending = np.arange(len(suffixes.lengths))
        groups = np.full(len(pending), _UNPLACED)
        prefix_lengths = np.ones(len(pending), np.int32)
        prefix_hashes = (
            hash_each(suffixes.scopes)[suffixes.scope_codes] * _HASH_MULTIPLIER
            + hashes[suffixes.codes[pending]]
        ) * _HASH_MULTIPLIER
        for length, level in enumerate(self.levels, start=1):
            groups[pending] = assignments = level[prefix_hashes >> 64 - self.bits]
            pending = pending[assignments == _UNPLACED]
            prefix_hashes = prefix_hashes[assignments == _UNPLACED]
            prefix_lengths[pending] += 1
            next_word_hashes = hashes[
                suffixes.codes.take(pending + length, mode="clip")
            ]
            prefix_hashes = (
                prefix_hashes + next_word_hashes * (suffixes.lengths[pending] > length)
            ) * _HASH_MULTIPLIER
        return (
            groups,
            prefix_lengths,
            (prefix_hashes >> 64 - self.bits).astype(np.int64),
        )

    def extended(self, frequencies: np.ndarray, budget: int) -> "Partitioning":
        """Return a copy with one more level, packing the buckets that fit the budget into new groups, largest first."""
        eligible_buckets = np.argsort(-frequencies, kind="stable")[
            np.count_nonzero(frequencies > budget) :
        ]
        level = np.full(len(frequencies), _UNPLACED, np.int32)
        first_group = max(
            (prev_level.max() + 1 for prev_level in self.levels), default=0
        )
        for group, members in enumerate(
            batch_by_size(frequencies[eligible_buckets], budget), first_group
        ):
            level[eligible_buckets[members]] = group
        return Partitioning(self.bits, (*self.levels, level))


def count_phrases(
    documents: DataFrame,
    scope: Column,
    max_words: int,
    min_count: int,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return ``scope, phrase, size, count`` for phrases of up to ``max_words`` words seen at least ``min_count`` times.

    Words are ASCII-lowercased and joined by single spaces. Overlapping occurrences and duplicate rows are all counted.
    The empty phrase (size 0) holds a scope's word count. A null text has no words, a null scope is treated as ``''``,
    and empty input gives empty output. Long texts are processed in chunks.

    The texts are scanned once for their size, once per prefix length that needs counting, and once for the leaves.
    """
    text, scope = (
        F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))
        for column in (F.col("text"), scope)
    )
    texts = documents.select(scope.alias("scope"), text.alias("text"))
    ship_package(documents.sparkSession)
    broadcast_plan = documents.sparkSession.sparkContext.broadcast(
        partition_vertically(texts, max_words, group_suffixes)
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _suffixes(batches, max_words):
            yield _leaf_blocks(
                suffixes, broadcast_plan.value, TaskContext.get().partitionId()
            )

    def build_subtrees(group: pa.Table) -> pa.Table:
        return pa.concat_tables(_subtree_levels(group, min_count))

    # Groups are evenly sized, so assign them to partitions round-robin rather than by hash.
    blocks = texts.mapInArrow(to_blocks, _BLOCK_SCHEMA).repartitionById(
        shuffle_partitions(texts), "group"
    )
    nodes = blocks.groupBy("group").applyInArrow(build_subtrees, _NODE_SCHEMA)
    # Merge partial counts. Only prefixes too frequent for one group have leaves in multiple groups.
    totals = nodes.groupBy("scope", "phrase", "size").agg(F.sum("count").alias("count"))
    return totals.filter(F.col("count") >= min_count)


def partition_vertically(
    texts: DataFrame, max_words: int, group_suffixes: int
) -> Partitioning:
    """Plan groups of at most ``group_suffixes`` suffixes, or smaller ones if shuffle partitions would be left idle."""
    max_suffixes = (
        texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0] // 2
    )
    bits = (BUCKETS_PER_GROUP * max_suffixes // group_suffixes).bit_length()
    plan = Partitioning(min(max(bits, FEWEST_BUCKET_BITS), MOST_BUCKET_BITS))
    frequencies = _count_next_prefixes(texts, plan, max_words)
    budget = min(
        max(frequencies.sum() // (2 * shuffle_partitions(texts)), SMALLEST_GROUP),
        group_suffixes,
    )
    plan = plan.extended(frequencies, budget)
    while frequencies.max() > budget and len(plan.levels) < max_words:
        frequencies = _count_next_prefixes(texts, plan, max_words)
        plan = plan.extended(frequencies, budget)
    return plan


def _count_next_prefixes(
    texts: DataFrame, plan: Partitioning, max_words: int
) -> np.ndarray:
    """Count the unassigned suffixes in each bucket of the plan's next level."""
    broadcast_plan = texts.sparkSession.sparkContext.broadcast(plan)
    n_buckets = 1 << plan.bits

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for suffixes in _suffixes(batches, max_words):
            np.add.at(counts, broadcast_plan.value.place(suffixes)[2], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    bucket_counts = (
        texts.mapInArrow(count_by_bucket, "bucket bigint, count bigint")
        .groupBy("bucket")
        .sum("count")
    )
    buckets, counts = bucket_counts.toArrow().columns
    broadcast_plan.unpersist()
    frequencies = np.zeros(n_buckets, np.int64)
    frequencies[buckets.to_numpy()] = counts.to_numpy()
    return frequencies


def _suffixes(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[Suffixes]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"], SLICE_BYTES)
    ):
        scopes = rows["scope"].cast(pa.binary()).dictionary_encode()
        for texts, n_overlap in iter_text_chunks(
            rows["text"], WORD, SLICE_BYTES, overlap=max_words - 1
        ):
            words = Words.of(texts, WORD, lower=True)
            if n_suffixes := len(words) - n_overlap:
                text_indices = parent_indices(words.counts)
                clause_ids = text_indices + np.searchsorted(
                    np.flatnonzero(is_in_class(words.data, PHRASE_DELIMITERS)),
                    words.starts,
                )
                lengths = np.minimum(
                    positions_in_runs(run_start_mask(clause_ids[::-1]))[::-1] + 1,
                    max_words,
                )
                (codes, vocabulary), scope_codes = (
                    words.encoded(),
                    scopes.indices.to_numpy()[text_indices[:n_suffixes]],
                )
                yield Suffixes(
                    vocabulary,
                    codes,
                    lengths[:n_suffixes],
                    scopes.dictionary,
                    scope_codes,
                )


def _leaf_blocks(
    suffixes: Suffixes, plan: Partitioning, partition_id: int
) -> pa.RecordBatch:
    """Pack suffixes into one block per group and scope, merging identical suffixes into a single leaf."""
    groups, prefix_lengths, buckets = plan.place(suffixes)
    # Suffixes that are too frequent even at full length needn't be colocated, so salt them into per-task groups.
    groups[groups == _UNPLACED] -= (
        partition_id * _LOCAL_GROUPS + buckets % _LOCAL_GROUPS
    )
    block_ids, block_to_suffix = factorize(
        groups * len(suffixes.scopes) + suffixes.scope_codes
    )

    padded_vocabulary = pc.binary_join_element_wise(
        suffixes.vocabulary.cast(pa.binary()), b"", b" "
    )
    words = padded_vocabulary.take(
        suffixes.codes[concat_ranges(np.arange(len(groups)), suffixes.lengths)]
    )
    suffix_texts = _concat_values(words, lengths_to_offsets(suffixes.lengths))
    leaf_ids, leaf_to_suffix = factorize(suffix_texts)
    leaf_counts = SparseRows.counted(len(block_to_suffix), block_ids, leaf_ids)

    leaves = leaf_to_suffix[leaf_counts.columns]
    columns = {
        "group": groups[block_to_suffix].astype(np.int32),
        "prefix_words": prefix_lengths[block_to_suffix],
        "scope": suffixes.scopes.take(suffixes.scope_codes[block_to_suffix]).view(
            pa.string()
        ),
        "words": _concat_values(suffix_texts.take(leaves), leaf_counts.bounds)
        .cast(pa.binary())
        .view(pa.string()),
    }
    for (name, dtype), values in zip(
        _LEAF_DTYPES.items(), [suffixes.lengths[leaves], leaf_counts.values]
    ):
        values = values.astype(dtype)
        columns[name] = binary_array(
            values.view(np.uint8), leaf_counts.bounds * values.itemsize
        ).cast(pa.binary())
    return pa.record_batch(columns)


def _subtree_levels(blocks: pa.Table, min_count: int) -> Iterator[pa.Table]:
    """Yield one group's subtree nodes and their counts level by level from the root, pruning infrequent nodes."""
    lengths, weights = (
        flat_bytes(blocks[name].combine_chunks())[0].view(dtype)
        for name, dtype in _LEAF_DTYPES.items()
    )
    codes, vocabulary = Words.of(blocks["words"].combine_chunks(), WORD).encoded()
    starts = lengths_to_offsets(lengths)
    block_ids = parent_indices(pc.binary_length(blocks["length"]).to_numpy())
    scopes = blocks["scope"].combine_chunks()

    depth = 0
    leaves = np.arange(len(lengths))
    edges = factorize(scopes)[0][block_ids]
    while len(leaves):
        node_ids, representative_indices = factorize(edges)
        totals = np.bincount(node_ids, weights[leaves]).astype(np.int64)
        representatives = leaves[representative_indices]
        # Nodes shallower than the group's prefixes also have leaves in other groups, so they can't be pruned here.
        may_be_frequent = (totals >= min_count) | (
            depth < blocks["prefix_words"][0].as_py()
        )
        output_leaves = representatives[may_be_frequent]
        sizes = np.full(len(output_leaves), depth)
        words = vocabulary.take(
            codes[concat_ranges(starts[output_leaves], sizes)]
        ).cast(pa.string())
        phrases = pc.binary_join(to_list_array(words, lengths_to_offsets(sizes)), " ")
        columns = [
            scopes.take(block_ids[output_leaves]),
            phrases,
            sizes,
            totals[may_be_frequent],
        ]
        yield pa.table(columns, ["scope", "phrase", "size", "count"])

        should_descend = may_be_frequent[node_ids] & (lengths[leaves] > depth)
        leaves = leaves[should_descend]
        depth, edges = (
            depth + 1,
            node_ids[should_descend].astype(np.int64) << 32
            | codes[starts[leaves] + depth],
        )


def _concat_values(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    data, offsets = flat_bytes(values)
    return binary_array(data, offsets[bounds])
