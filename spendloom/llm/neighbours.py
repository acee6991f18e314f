"""Approximate nearest neighbour search by inner product over a :class:`~spendloom.llm.vector_index.VectorIndex`.

Each query looks up its nearest centroids in the graph and probes the posting lists of those within a given ratio of
the closest centroid's distance. This probes few lists when one centroid is clearly closest and more otherwise. The
selected lists are then scanned exhaustively.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import positions_in_runs, run_start_mask
from spendloom.llm.samples import sample_by_hash
from spendloom.llm.vector_index import (
    BUNDLE_LISTS,
    VectorIndex,
    VectorSet,
    as_matrix,
    build_index,
    encode_bundle_masks,
    decode_bundle_masks,
    project_to_unit_sphere,
    group_page_pairs,
    filter_valid_vectors,
)
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import top_n_per_group
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import materialize, shuffle_partitions

log = logging.getLogger(__name__)

TUNING_QUERIES = 256
MAX_BUFFERED_MATCHES = 1 << 19
QUERIES_AT_ONCE = 2048
ENTRIES_AT_ONCE = 256
CHOICES_AT_ONCE = 1 << 21
# Conservative bound on the rounding error of a dot product, relative to the norms of the two vectors.
ROUNDING_TOLERANCE = 1e-10

_MATCH_DTYPE = np.dtype(
    [
        ("asked", np.int64),
        ("entry", np.int64),
        ("first_id", np.int64),
        ("score", np.float64),
    ]
)
_MATCH_SCHEMA = "asked bigint, entry bigint, first_id bigint, score double"


@dataclass(frozen=True)
class ProbeConfig:
    """Search ``width`` centroids, and scan the lists within ``ratio`` times the nearest centroid's distance."""

    width: int
    ratio: float


def search_within(df: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Run :func:`search` for the rows matching ``is_query`` against all rows, building one index per dimension."""
    queries = df.filter(is_query)
    dimension = F.size("embedding")
    dimensions = [
        size
        for (size,) in filter_valid_vectors(queries)
        .select(F.size("vector"))
        .distinct()
        .collect()
    ]
    return union_by_name(
        search(build_index(df.filter(dimension == size)), queries, k)
        for size in dimensions or [0]
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    probing: ProbeConfig | None = None,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours, excluding itself: ``query_id, rank, vec_id, score``.

    ``queries`` must have ``vec_id`` and ``embedding``. The score is the double-precision inner product, with ties
    broken by the smaller id. Invalid queries and those of a different dimension return no rows. Duplicate ids on either
    side are deduplicated, keeping the best score. Either side may be empty.

    Unless ``probing`` is given, it is tuned to ``target_recall`` by brute force on ``TUNING_QUERIES`` sampled queries.
    """
    query_set = VectorSet.of(
        filter_valid_vectors(queries).filter(F.size("vector") == index.dimension)
    )
    fetch_k = k + 1  # One of the results may be the query itself.
    probing = probing or tune_probe_config(
        index, query_set.entries, fetch_k, target_recall
    )
    matches = _scan_lists(index, query_set.entries, fetch_k, probing)

    # Duplicate vectors have equal scores, so only an entry's smallest ids can reach the top k.
    smallest_ids = top_n_per_group(
        index.vectors.members, ["entry"], ["vec_id"], fetch_k
    ).drop("position")
    candidates = _top_k_per_query(
        lookup(matches, smallest_ids, ["entry"], "inner"), "asked", ["vec_id"], fetch_k
    ).drop("position")
    neighbours = lookup(
        query_set.members.toDF("asked", "query_id"), candidates, ["asked"], "inner"
    ).filter("query_id != vec_id")
    return _top_k_per_query(neighbours, "query_id", ["vec_id"], k).selectExpr(
        "query_id", "position AS rank", "vec_id", "score"
    )


def tune_probe_config(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> ProbeConfig:
    """Return the narrowest probe configuration that achieves ``target_recall`` on a bounded sample of the queries."""
    sample = (
        sample_by_hash(queries, TUNING_QUERIES, "vector").toArrow().sort_by("entry")
    )
    if not len(sample) or not index.list_sizes.any():
        return ProbeConfig(k, 1.0)
    sample_queries = sample.to_struct_array().combine_chunks()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_mask = np.ones((1, len(sample_queries)), bool)
        return (
            _to_record_batch(
                _match_queries(sample_queries, probe_mask, batch.to_struct_array(), k)
            )
            for batch in batches
        )

    all_entries = index.vectors.entries.withColumns(
        {"list": F.lit(0), "choice": F.lit(0)}
    )
    ground_truth = _top_k_per_query(
        all_entries.mapInArrow(brute_force_search, _MATCH_SCHEMA),
        "asked",
        ["first_id", "entry"],
        k,
    )
    postings = (
        index.postings.join(F.broadcast(ground_truth), "entry")
        .select("asked", "position", "list")
        .toArrow()
    )
    query_idx = np.searchsorted(
        sample["entry"].to_numpy(), postings["asked"].to_numpy()
    )
    list_idx = postings["list"].to_numpy()
    neighbours, neighbour_idx = np.unique(
        query_idx * k + postings["position"].to_numpy(), return_inverse=True
    )

    points = project_to_unit_sphere(
        as_matrix(sample_queries.field("vector"), index.dimension)
    )
    width = 2 * k
    while True:
        list_ids, distances = index.graph.value.nearest(points, width)
        list_ratios = np.full((len(points), len(index.list_sizes)), np.inf, np.float32)
        np.put_along_axis(list_ratios, list_ids, _distance_ratios(distances), axis=1)
        list_ratios[:, -1] = 1
        required_ratios = np.full(len(neighbours), np.inf)
        np.minimum.at(required_ratios, neighbour_idx, list_ratios[query_idx, list_idx])
        ratio = float(np.quantile(required_ratios, target_recall, method="higher"))
        if np.isfinite(ratio):
            probing = ProbeConfig(width, ratio)
            log.info(
                "%s has a recall of %.3f on %d queries",
                probing,
                np.mean(required_ratios <= ratio),
                len(points),
            )
            return probing
        width *= 2


def _distance_ratios(distances: np.ndarray) -> np.ndarray:
    return distances / np.maximum(distances[:, :1], 1e-6)


def _scan_lists(
    index: VectorIndex, queries: DataFrame, k: int, probing: ProbeConfig
) -> DataFrame:
    """Return each query's top ``k`` entries from its probed lists, scanning pairs of query and index pages."""
    graph = index.graph
    list_sizes = index.list_sizes
    dimension = index.dimension

    def select_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        list_ids, distances = graph.value.nearest(
            project_to_unit_sphere(matrix), probing.width
        )
        needed_for_k = (
            np.cumsum(list_sizes[list_ids], axis=1) - list_sizes[list_ids] < k
        )
        selected = needed_for_k | (_distance_ratios(distances) <= probing.ratio)
        outlier_list = len(list_sizes) - 1
        return encode_bundle_masks(
            np.insert(list_ids, 0, outlier_list, axis=1),
            np.insert(selected, 0, list_sizes[outlier_list] > 0, axis=1),
        )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in _iter_chunks(batch, CHOICES_AT_ONCE // len(list_sizes) + 1)
        ):
            query_idx, bundle_ids, masks = select_lists(
                as_matrix(chunk["vector"], dimension)
            )
            yield chunk.take(query_idx).append_column(
                "bundle", pa.array(bundle_ids)
            ).append_column("mask", masks)

    def scan_pages(pages: pa.Table) -> pa.Table:
        is_query = pages["is_query"].to_numpy()
        page_queries, entries = (
            pages.filter(mask).to_struct_array().combine_chunks()
            for mask in (is_query, ~is_query)
        )
        matches = (
            _match_queries(chunk, decode_bundle_masks(chunk.field("mask")), entries, k)
            for chunk in _iter_chunks(page_queries, QUERIES_AT_ONCE)
        )
        return pa.Table.from_batches(map(_to_record_batch, matches))

    # Queries are small but compute-heavy, so repartition them across all tasks.
    repartitioned = queries.select("entry", "vector").repartition(
        shuffle_partitions(queries), "entry"
    )
    schema = f"{repartitioned.schema.toDDL()}, bundle int, mask binary"
    probes = materialize(repartitioned.mapInArrow(build_probes, schema))
    return _top_k_per_query(
        group_page_pairs(probes, index).applyInArrow(scan_pages, _MATCH_SCHEMA),
        "asked",
        ["first_id", "entry"],
        k,
    )


def _iter_chunks(
    rows: pa.RecordBatch | pa.Array, size: int
) -> Iterator[pa.RecordBatch | pa.Array]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _match_queries(
    queries: pa.StructArray, probe_mask: np.ndarray, entries: pa.StructArray, k: int
) -> np.ndarray:
    """Return each query's top ``k`` entries from the lists it probes.

    ``probe_mask`` has one row per list in the bundle and one column per query. The first pass records only the best
    score in each block of a list. The ``k``-th highest of these is the query's threshold, and the second pass rescans
    only the blocks that reach it.
    """
    query_vectors = as_matrix(queries.field("vector"), len(queries[0]["vector"]))
    entry_vectors = (
        entries.field("vector").flatten().to_numpy().reshape(len(entries), -1)
    )
    list_ids, choices, entry_ids, first_ids = (
        entries.field(c).to_numpy() for c in ("list", "choice", "entry", "first_id")
    )
    order = np.lexsort([first_ids, list_ids])
    blocks = np.split(
        order,
        np.flatnonzero(
            positions_in_runs(run_start_mask(list_ids[order])) % ENTRIES_AT_ONCE == 0
        )[1:],
    )

    margins = ROUNDING_TOLERANCE * np.linalg.norm(query_vectors, axis=1)
    upper_bounds, lower_bounds = np.full(
        (2, len(blocks) + k, len(query_vectors)), -np.inf
    )
    for block_idx, block in enumerate(blocks):
        query_idx = np.flatnonzero(probe_mask[list_ids[block[0]] % BUNDLE_LISTS])
        vectors = entry_vectors[block].astype(np.float64)
        scores = query_vectors[query_idx] @ vectors.T
        best_idx = scores.argmax(axis=1)
        best_scores = scores[np.arange(len(query_idx)), best_idx]
        margin = margins[query_idx] * np.linalg.norm(vectors, axis=1).max()
        upper_bounds[block_idx, query_idx] = best_scores + margin
        # An entry in several posting lists counts towards the threshold only in its primary list.
        lower_bounds[block_idx, query_idx] = np.where(
            choices[block[best_idx]] == 0, best_scores - margin, -np.inf
        )
    thresholds = np.partition(lower_bounds, -k, axis=0)[-k]

    buffered, n_buffered = [], 0
    for block, upper_bound in zip(blocks, upper_bounds):
        query_idx = np.flatnonzero(
            (upper_bound >= thresholds) & (upper_bound > -np.inf)
        )
        vectors = entry_vectors[block].astype(np.float64)
        min_scores = (
            thresholds[query_idx]
            - margins[query_idx] * np.linalg.norm(vectors, axis=1).max()
        )
        row, column = _top_k_indices(
            query_vectors[query_idx] @ vectors.T, min_scores, k
        )
        # Matrix product rounding varies between pages. Rescore each pair separately so its score is deterministic.
        exact_scores = (query_vectors[query_idx[row]] * vectors[column]).sum(axis=1)
        columns = [
            queries.field("entry").to_numpy()[query_idx[row]],
            entry_ids[block[column]],
            first_ids[block[column]],
        ]
        buffered.append(np.rec.fromarrays([*columns, exact_scores], dtype=_MATCH_DTYPE))
        n_buffered += len(exact_scores)
        if n_buffered > MAX_BUFFERED_MATCHES:
            buffered = [_prune_to_top_k(np.concatenate(buffered), k)]
            n_buffered = 0
    return _prune_to_top_k(np.concatenate(buffered), k)


def _top_k_indices(
    scores: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores at or above its minimum. Ties go to the earlier column."""
    selected = scores >= min_scores[:, None]
    if len(rows_over_k := np.flatnonzero(selected.sum(axis=1) > k)):
        scores = scores[rows_over_k]
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        above = scores > kth_score
        tied = scores == kth_score
        selected[rows_over_k] = above | tied & (
            tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)
        )
    return np.divmod(np.flatnonzero(selected), selected.shape[1])


def _prune_to_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    matches = matches[
        np.lexsort(
            [matches["entry"], matches["first_id"], -matches["score"], matches["asked"]]
        )
    ]
    matches = matches[run_start_mask(matches["asked"], matches["entry"])]
    return matches[positions_in_runs(run_start_mask(matches["asked"])) < k]


def _to_record_batch(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(matches[name]) for name in _MATCH_DTYPE.names}
    )


def _top_k_per_query(
    matches: DataFrame, query_col: str, candidate_cols: list[str], k: int
) -> DataFrame:
    deduplicated = matches.groupBy(query_col, *candidate_cols).agg(
        F.max("score").alias("score")
    )
    return top_n_per_group(
        deduplicated, [query_col], [F.desc("score"), *candidate_cols], k
    )
