"""An exact Hamming-distance self-join of 64-bit fingerprints that traverses node pairs of their binary trie.

Split the bits into ``max_distance + 1`` blocks arranged in a ring. Any matching pair then has a starting block from
which the first ``j`` blocks contain fewer than ``j`` mismatches for every ``j`` (Qin and Xiao, "Pigeonring", 2018). The
trie is therefore traversed once per rotation, with an error budget that starts at 0 and grows by one per block.
Subtries below the first block are independent and are distributed across tasks.

A node pair with too many fingerprints for one task is repeatedly expanded in Spark into the descendant pairs that are
still within the budget. Tasks complete the traversal locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import lengths_to_offsets, batch_by_size
from spendloom.llm.tasks import ship_package
from spendloom.llm.tries import BITS, Tries
from spendloom.operators.joins import lookup
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import materialize, shuffle_partitions

SMALLEST_CAPACITY = 1 << 11
LARGEST_CAPACITY = 1 << 18
LEVELS_PER_EXPANSION = 4
FINGERPRINT_BATCH_SIZE = 1 << 15

# Key of a node pair: the rotation, the smaller of the two prefixes, and the XOR of the two prefixes.
_PAIR_KEY = ["rotation", "node", "flips"]


def spanning_links(
    fingerprints: DataFrame, max_distance: int, capacity: int | None = None
) -> DataFrame:
    """Return ``source, target`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a column of distinct ``fingerprint`` values and is read several times. Each task merges
    the pairs it finds and emits one edge per fingerprint, avoiding quadratic output for dense clusters. ``capacity`` is
    the maximum number of fingerprints in a node pair handled by one task; it affects the plan, never the components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    n_blocks = max_distance + 1
    error_budget = np.maximum(-(-np.arange(BITS + 1) * n_blocks // BITS) - 1, 0)
    if capacity is None:
        entries_per_task = (
            fingerprints.count() * n_blocks // shuffle_partitions(fingerprints)
        )
        capacity = min(max(entries_per_task, SMALLEST_CAPACITY), LARGEST_CAPACITY)

    rotations = F.explode(
        F.lit([block * BITS // n_blocks for block in range(n_blocks)])
    ).alias("rotation")
    rotate_expr = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS bits"
    entries = fingerprints.select("fingerprint", rotations).selectExpr(
        "rotation", rotate_expr, "0L AS flips"
    )
    node_pairs = union_by_name(
        list(_bounded_node_pairs(entries, BITS // n_blocks, error_budget, capacity))
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                batch[side].value_lengths().to_numpy() for side in ("lower", "upper")
            )
            for row_slice in batch_by_size(sizes, FINGERPRINT_BATCH_SIZE):
                yield _link_node_pairs(batch[row_slice], error_budget)

    ship_package(fingerprints.sparkSession)
    return node_pairs.mapInArrow(link_partition, "source bigint, target bigint")


def _bounded_node_pairs(
    entries: DataFrame, depth: int, error_budget: np.ndarray, capacity: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the node pairs that fit in one task, with their ``lower`` and ``upper`` fingerprints."""
    while True:
        prefix = F.shiftrightunsigned("bits", BITS - depth)
        other_prefix = prefix.bitwiseXOR(F.col("flips"))
        paired = entries.withColumns(
            {"node": F.least(prefix, other_prefix), "is_upper": prefix > other_prefix}
        )
        both_exist = (F.col("flips") == 0) | (F.min("is_upper") != F.max("is_upper"))
        sizes = paired.groupBy(*_PAIR_KEY).agg(
            F.count("*").alias("size"), both_exist.alias("both_exist")
        )
        oversized = materialize(sizes.filter(F.col("size") > max(capacity, 2)))
        if oversized.isEmpty():
            yield _group_node_pairs(paired)
            return
        yield _group_node_pairs(lookup(paired, oversized, _PAIR_KEY, "left_anti"))

        levels = min(LEVELS_PER_EXPANSION, BITS - depth)
        depth += levels
        to_expand = materialize(
            lookup(paired, oversized.filter("both_exist"), _PAIR_KEY, "left_semi")
        )
        entries = (
            to_expand.withColumn(
                "more", F.explode(F.sequence(F.lit(0), F.lit((1 << levels) - 1)))
            )
            .select(
                "rotation",
                "bits",
                F.shiftleft("flips", levels).bitwiseOR(F.col("more")).alias("flips"),
            )
            .filter(F.bit_count("flips") <= int(error_budget[depth]))
        )


def _group_node_pairs(paired: DataFrame) -> DataFrame:
    def collect_side(is_member: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(is_member, F.col("bits"))))

    grouped = paired.groupBy(*_PAIR_KEY).agg(
        collect_side(~F.col("is_upper")).alias("lower"),
        collect_side(F.col("is_upper")).alias("upper"),
    )
    can_match = "IF(flips = 0, size(lower) > 1, size(lower) > 0 AND size(upper) > 0)"
    return grouped.filter(can_match).select("rotation", "lower", "upper")


def _link_node_pairs(
    node_pairs: pa.RecordBatch, error_budget: np.ndarray
) -> pa.RecordBatch:
    """Traverse the node pairs and return spanning edges. An empty ``upper`` side means a self-join of ``lower``."""
    two_sided = np.flatnonzero(node_pairs["upper"].value_lengths().to_numpy())
    node_lists = pa.concat_arrays(
        [node_pairs["lower"], node_pairs["upper"].take(two_sided)]
    )
    bits = node_lists.flatten().to_numpy().view(np.uint64)
    sizes = node_lists.value_lengths().to_numpy()
    lower = np.arange(len(node_pairs))
    upper = np.arange(len(node_pairs))
    upper[two_sided] = np.arange(len(node_pairs), len(node_lists))

    rotation = np.repeat(
        node_pairs["rotation"].to_numpy()[np.append(lower, two_sided)], sizes
    ).astype(np.uint64)
    unrotated = (bits >> rotation | bits << (BITS - rotation) % BITS).view(np.int64)
    fingerprints, fingerprint_ids = np.unique(unrotated, return_inverse=True)
    roots = np.arange(len(fingerprints))
    for a, b in Tries(bits, lengths_to_offsets(sizes)).close_leaves(
        lower, upper, error_budget
    ):
        roots = _union_sets(roots, fingerprint_ids[a], fingerprint_ids[b])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"source": fingerprints[non_roots], "target": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair in ``a`` and ``b``.

    On entry and on return, paths are fully compressed: every element points directly to its set's smallest member.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
