"""A vector index with balanced posting lists (Chen et al., "SPANN", 2021) for maximum inner product search.

Only the centroids and their graph are held in memory. Each vector is assigned to its nearest centroid, and boundary
vectors are replicated to several. Lists are split into pages of bounded size, so a skewed list can't overload a task.

Vectors are scaled by the largest norm, so a few high-norm outliers would compress the distances between all others.
Outliers are instead stored in a final list that has no centroid and is scanned by every query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spendloom.llm.arrays import to_list_array, lengths_to_offsets
from spendloom.llm.centroids import CentroidGraph, balanced_centroids
from spendloom.llm.samples import sample_by_hash
from spendloom.llm.tasks import ship_package
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import top_n_per_group
from spendloom.operators.unions import union_by_name
from spendloom.sources.workspace import materialize, shuffle_partitions

PAGE_VECTORS, PAGE_COMPONENTS = 1 << 16, 1 << 22
# Number of adjacent lists scanned together. A query is shuffled once per bundle rather than once per probed list.
BUNDLE_LISTS = 256
POSTING_BEAM = 12
SAMPLED_PER_LIST = 8
OUTLIER_FACTOR = 2


@dataclass(frozen=True)
class VectorSet:
    """Deduplicated vectors: ``entries`` has ``entry, first_id, vector`` and ``members`` has ``entry, vec_id``."""

    entries: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, valid_df: DataFrame) -> "VectorSet":
        digest = F.struct(
            *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("low", "high"))
        ).alias("digest")
        deduped = valid_df.groupBy(digest).agg(
            F.min("vec_id").alias("first_id"), F.any_value("vector").alias("vector")
        )
        entries = materialize(
            deduped.withColumn("entry", F.monotonically_increasing_id())
        )
        members = lookup(
            valid_df.select(digest, "vec_id"),
            entries.select("digest", "entry"),
            ["digest"],
            "inner",
        )
        return cls(entries.drop("digest"), members.select("entry", "vec_id").distinct())


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index: ``postings`` has a row per entry and ``list``; ``list_sizes`` counts primary assignments."""

    dimension: int
    largest_norm: float
    graph: Broadcast
    list_sizes: np.ndarray
    vectors: VectorSet
    postings: DataFrame


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, norm`` for rows with an id and a finite, nonzero ``embedding`` without null elements."""
    # Store and shuffle single-precision vectors as floats, casting to double only for multiplication.
    dtype = (
        "array<float>"
        if rows.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(dtype).alias("vector")
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return vectors.withColumn("norm", norm).filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )


def build_index(
    rows: DataFrame,
    list_size: int = 128,
    replicas: int = 4,
    closure: float = 1.1,
    sample_size: int = 32_768,
    centroid_bytes: int = 128 << 20,
) -> VectorIndex:
    """Index every row that passes :func:`filter_valid_vectors`. Dimensions must match, and duplicates share one entry.

    Each vector is assigned to up to ``replicas`` lists whose centroids are within ``closure`` times the distance to the
    nearest one. There is one centroid per ``list_size`` entries, up to a limit of ``centroid_bytes``, since they are
    broadcast to every worker; beyond that the lists grow longer. Each machine fits centroids on at most
    ``sample_size`` vectors at a time.
    """
    spark = rows.sparkSession
    valid_df = filter_valid_vectors(rows)
    dimension, max_dim = valid_df.agg(
        *(F.coalesce(agg(F.size("vector")), F.lit(1)) for agg in (F.min, F.max))
    ).first()
    if dimension != max_dim:
        raise ValueError(
            f"an index can't hold vectors of both {dimension} and {max_dim} components"
        )
    top_norms = [
        norm
        for (norm,) in valid_df.select("norm").orderBy(F.desc("norm")).take(list_size)
    ] or [1.0]
    largest_norm = next(
        norm for norm in top_norms if norm <= OUTLIER_FACTOR * top_norms[-1]
    )
    vectors = VectorSet.of(valid_df)
    n_centroids = min(
        vectors.entries.count() // list_size, centroid_bytes // (4 * dimension)
    )
    graph = spark.sparkContext.broadcast(
        _fit_graph(vectors.entries, dimension, largest_norm, n_centroids, sample_size)
    )

    def select_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_outlier = np.linalg.norm(matrix, axis=1) > largest_norm * (1 + 1e-9)
        points = project_to_unit_sphere(matrix * ~is_outlier[:, None], largest_norm)
        lists, is_selected = graph.value.boundary_lists(
            points, max(POSTING_BEAM, replicas), replicas, closure
        )
        lists[is_outlier, 0], is_selected[is_outlier, 1:] = len(graph.value), False
        return lists, is_selected

    postings = materialize(assign_to_lists(vectors.entries, dimension, select_lists))
    list_sizes = _list_sizes(postings.filter("choice = 0"), len(graph.value) + 1)
    return VectorIndex(dimension, largest_norm, graph, list_sizes, vectors, postings)


def _fit_graph(
    entries: DataFrame,
    dimension: int,
    largest_norm: float,
    n_centroids: int,
    sample_size: int,
) -> CentroidGraph:
    """Fit about ``n_centroids`` centroids. If one sample yields too few, split its clusters in parallel tasks."""

    def to_points(table: pa.Table) -> np.ndarray:
        return project_to_unit_sphere(
            as_matrix(table["vector"].combine_chunks(), dimension), largest_norm
        )

    sample = to_points(
        sample_by_hash(entries, sample_size, "vector").select("vector").toArrow()
    )
    count = max(1, min(n_centroids, len(sample) // SAMPLED_PER_LIST))
    coarse_graph = CentroidGraph(
        balanced_centroids(sample, count)
        if len(sample)
        else np.zeros((1, dimension + 1))
    )
    if count >= n_centroids:
        return coarse_graph
    broadcast_graph = entries.sparkSession.sparkContext.broadcast(coarse_graph)

    def find_nearest_cluster(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_graph.value.boundary_lists(
            project_to_unit_sphere(matrix, largest_norm), POSTING_BEAM, 1, 1.0
        )

    assigned_df = materialize(assign_to_lists(entries, dimension, find_nearest_cluster))
    sizes = _list_sizes(assigned_df, count)
    centroids_per_cluster = np.maximum(
        np.rint(sizes * (n_centroids / sizes.sum())), 1
    ).astype(int)

    def split_cluster(cluster: pa.Table) -> pa.Table:
        list_id = cluster["list"][0].as_py()
        points = to_points(cluster.sort_by("position"))
        centroids = balanced_centroids(
            points, min(centroids_per_cluster[list_id], len(points))
        )
        return pa.table(
            {"list": [list_id], "centroids": [centroids.astype(np.float32).tobytes()]}
        )

    # Downsample each cluster to about sample_size rows before the shuffle, then apply the exact limit.
    is_sampled = F.pmod(F.xxhash64("vector"), F.lit(sizes)[F.col("list")]) < sample_size
    sampled_df = top_n_per_group(
        assigned_df.filter(is_sampled), ["list"], [F.xxhash64("vector")], sample_size
    )
    subclusters = (
        sampled_df.groupBy("list")
        .applyInArrow(split_cluster, "list bigint, centroids binary")
        .toArrow()
        .sort_by("list")
    )
    centroids = np.frombuffer(
        b"".join(subclusters["centroids"].to_pylist()), np.float32
    )
    return CentroidGraph(centroids.reshape(-1, dimension + 1))


def _list_sizes(postings: DataFrame, count: int) -> np.ndarray:
    list_ids, sizes = postings.groupBy("list").count().toArrow().columns
    return np.bincount(list_ids.to_numpy(), sizes.to_numpy(), count).astype(np.int64)


def assign_to_lists(
    entries: DataFrame,
    dimension: int,
    select_lists: Callable[[np.ndarray], tuple[np.ndarray, ...]],
) -> DataFrame:
    """Explode each entry into one row per assigned ``list``, with the assignment's zero-based rank in ``choice``.

    ``select_lists`` returns a row of candidate list ids per vector, and a boolean mask of the ones to use.
    """

    def with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, mask = select_lists(as_matrix(batch["vector"], dimension))
            yield batch.append_column(
                "lists",
                to_list_array(
                    lists[mask].astype(np.int32), lengths_to_offsets(mask.sum(axis=1))
                ),
            )

    ship_package(entries.sparkSession)
    assigned_df = entries.mapInArrow(
        with_lists, entries.withColumn("lists", F.lit(None).cast("array<int>")).schema
    )
    return assigned_df.select(
        *entries.columns, F.posexplode("lists").alias("choice", "list")
    )


def encode_bundle_masks(
    lists: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Group each row's selected lists by bundle. Return row indices, bundle ids and bitmasks with one bit per list."""
    row, _ = np.nonzero(is_selected)
    masks = np.zeros((len(lists), lists.max() // BUNDLE_LISTS + 1, BUNDLE_LISTS), bool)
    masks.reshape(len(lists), -1)[row, lists[is_selected]] = True
    row, bundle = np.nonzero(masks.any(axis=2))
    return (
        row,
        bundle.astype(np.int32),
        pa.array(map(bytes, np.packbits(masks[row, bundle], axis=1)), pa.binary()),
    )


def decode_bundle_masks(masks: pa.Array) -> np.ndarray:
    """Unpack :func:`encode_bundle_masks` bitmasks into a boolean matrix with a row per list and a column per mask."""
    packed = np.frombuffer(b"".join(masks.to_pylist()), np.uint8).reshape(
        len(masks), -1
    )
    return np.unpackbits(packed.T, axis=0).view(bool)


def group_page_pairs(probes: DataFrame, index: VectorIndex) -> GroupedData:
    """Build a group for every (probe page, posting page) pair within each ``bundle``, using one shuffle.

    ``is_query`` distinguishes probes from postings. Pages are capped at about ``PAGE_VECTORS`` and ``PAGE_COMPONENTS``.
    """
    postings = index.postings.withColumn(
        "bundle", F.expr(f"int(list DIV {BUNDLE_LISTS})")
    )
    page_size = min(PAGE_VECTORS, PAGE_COMPONENTS // index.dimension + 1)
    sides = {"queries": F.col("is_query"), "entries": ~F.col("is_query")}
    combined_df = union_by_name(
        [
            probes.withColumn("is_query", F.lit(True)),
            postings.withColumn("is_query", F.lit(False)),
        ]
    )
    page_counts = combined_df.groupBy("bundle").agg(
        *(
            F.ceil(F.count_if(cond) / page_size).alias(side)
            for side, cond in sides.items()
        )
    )
    # Safe to broadcast: with one row per bundle, the size is bounded by the number of centroids.
    paged_df = combined_df.join(
        F.broadcast(page_counts.filter("queries > 0 AND entries > 0")), "bundle"
    )
    for side, is_on_side in sides.items():
        hashed_page = F.array(F.pmod(F.xxhash64("entry"), side))
        all_pages = F.sequence(F.lit(0), F.col(side) - 1)
        paged_df = paged_df.withColumn(
            f"{side}_page",
            F.explode(F.when(is_on_side, hashed_page).otherwise(all_pages)),
        )
    group_keys = ["bundle", "queries_page", "entries_page"]
    return (
        paged_df.drop(*sides)
        .repartition(shuffle_partitions(paged_df), *group_keys)
        .groupBy(*group_keys)
    )


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def project_to_unit_sphere(
    vectors: np.ndarray, largest_norm: float | None = None
) -> np.ndarray:
    """Map vectors to unit vectors with one extra dimension, so that a shorter distance means a larger inner product.

    Indexed vectors are all scaled by ``largest_norm``, and the extra component pads them to unit length. Queries are
    normalized individually, so their extra component is 0 (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / (largest_norm or np.linalg.norm(vectors, axis=1, keepdims=True))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)
