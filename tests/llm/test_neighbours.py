import timeit
from time import thread_time

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendloom.llm import vector_index
from spendloom.llm.centroids import CentroidGraph, balanced_centroids, squared_distances
from spendloom.llm.neighbours import (
    ProbeConfig,
    search,
    search_within,
    tune_probe_config,
)
from spendloom.llm.queries import nearest_neighbours, read_table
from spendloom.llm.vector_index import (
    build_index,
    encode_bundle_masks,
    decode_bundle_masks,
    project_to_unit_sphere,
)
from tests.llm.support import query_corpus, with_conflicting_columns
from tests.support import rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    """Yield the exact top-k ``(query_id, rank, vec_id, score)`` rows per query, given a dict of vectors by ID."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in sorted(query_ids):
        scores = matrix @ np.array(vectors[query_id], float)
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        yield from (
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, start=1)
        )


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def generate_clustered_vectors(count, seed=0):
    """Generate vectors in 30 clusters of differing variance, with a third of the points in one cluster."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.where(np.arange(count) % 3, rng.integers(30, size=count), 0)
    return rng.normal(size=(30, 16))[cluster_ids] + rng.normal(size=(count, 16)) * (
        0.1 + cluster_ids[:, None] / 100
    )


def test_centroid_assignments_are_balanced_on_skewed_clusters():
    points = generate_clustered_vectors(6000)
    sizes = np.bincount(
        squared_distances(points, balanced_centroids(points, 60)).argmin(axis=1)
    )
    assert sizes.max() < 3 * sizes.mean()


def test_large_graph_built_in_blocks_has_high_recall():
    training_points, points = np.split(generate_clustered_vectors(36_200), [36_000])
    centroids = balanced_centroids(training_points, 12_000)
    actual, _ = CentroidGraph(centroids).nearest(points, 40)
    expected = np.argsort(squared_distances(points, centroids), axis=1)[:, :10]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 9
    )


def test_graph_finds_nearest_centroids():
    centroids, points = np.split(generate_clustered_vectors(2300), [2000])
    actual, distances = CentroidGraph(centroids).nearest(points, 20)
    expected = np.argsort(squared_distances(points, centroids), axis=1)[:, :10]
    assert (
        np.mean(
            [
                len(set(actual_ids) & set(expected_ids))
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 9.5
    )
    assert (np.diff(distances) >= 0).all() and all(
        len(set(row)) == 20 for row in actual
    )


def test_search_time_scales_at_most_linearly_with_beam_width():
    centroids, points = np.split(
        np.random.default_rng(0).normal(size=(8100, 32)), [8000]
    )
    graph = CentroidGraph(centroids)

    def measure_seconds_per_candidate(width):
        return (
            min(
                timeit.repeat(
                    lambda: graph.nearest(points, width),
                    timer=thread_time,
                    number=1,
                    repeat=3,
                )
            )
            / width
        )

    assert measure_seconds_per_candidate(4000) < 1.5 * measure_seconds_per_candidate(
        100
    )
    actual, _ = graph.nearest(points, 4000)
    assert (
        actual[:, :50]
        == np.argsort(squared_distances(points, centroids), axis=1)[:, :50]
    ).all()
    assert all(len(set(row)) == 4000 for row in actual)


def test_probed_lists_are_encoded_as_one_mask_per_query_and_bundle():
    list_ids = np.array([np.arange(1000), np.arange(1000)[::-1]])
    query_indices, bundle_ids, masks = encode_bundle_masks(
        list_ids, np.array([list_ids[0] >= 0, list_ids[1] == 300])
    )
    assert list(zip(query_indices, bundle_ids)) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 1),
    ]
    assert (
        decode_bundle_masks(masks).sum() == 1001
        and decode_bundle_masks(masks)[300 - 256, -1]
    )


def test_exhaustive_search_across_bundles_matches_brute_force(spark):
    vectors = dict(enumerate(generate_clustered_vectors(3000).round().tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(vectors_df, list_size=4)
    assert (
        len(index.list_sizes) > vector_index.BUNDLE_LISTS
        and index.postings.count() > index.list_sizes.sum()
    )
    neighbours_df = search(
        index,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        probing=ProbeConfig(width=3000, ratio=1e9),
    )
    assert rows(neighbours_df) == list(
        brute_force_neighbours(vectors, range(0, 3000, 20), 10)
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    vectors = dict(
        rows(query_corpus(sf_dir, "SELECT vec_id, embedding FROM embeddings"))
    )
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = rows(nearest_neighbours(spark, sf_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93
    exact_scores = [
        np.dot(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_tuned_probe_config_maintains_recall_on_held_out_queries(spark, data_dir):
    vectors_df = read_table(spark, str(data_dir / "sf0.1"), "embeddings")
    index = build_index(vectors_df)
    vectors = dict(rows(vectors_df, "vec_id", "embedding"))
    probe_config = tune_probe_config(
        index, index.vectors.entries.filter("first_id % 20 > 0"), 21, 0.96
    )
    actual = rows(
        search(index, vectors_df.filter("vec_id % 20 = 0"), 20, probing=probe_config)
    )
    assert (
        recall(
            actual,
            list(
                brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
            ),
        )
        >= 0.93
    )
    assert index.postings.count() < 1.1 * len(vectors)


@pytest.mark.parametrize(
    "stretch, sample_size", [(1, 32_768), (10_000, 32_768), (1, 200)]
)
def test_probing_few_lists_gives_high_recall_on_clustered_vectors(
    spark, as_if_large, monkeypatch, stretch, sample_size
):
    """Check recall, including with a large-norm outlier and a sample too small to train all centroids."""
    monkeypatch.setattr(vector_index, "PAGE_VECTORS", 40)
    points = generate_clustered_vectors(6000)
    points[7] *= stretch
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(vectors_df, list_size=40, sample_size=sample_size)
    assert (
        index.list_sizes.sum()
        == len(vectors)
        < index.postings.count()
        <= 1.5 * len(vectors)
    )
    assert (
        len(index.list_sizes) == pytest.approx(150, abs=10)
        and index.list_sizes.max() < 4 * 40
    )

    probe_config = tune_probe_config(
        index, index.vectors.entries.filter("first_id % 20 = 1"), 11, 0.96
    )
    _, distances = index.graph.value.nearest(
        project_to_unit_sphere(points[::20]), probe_config.width
    )
    assert (distances <= probe_config.ratio * distances[:, :1]).sum(
        axis=1
    ).mean() < len(index.list_sizes) / 6
    actual = rows(
        search(index, vectors_df.filter("vec_id % 20 = 0"), 10, probing=probe_config)
    )
    assert (
        recall(actual, list(brute_force_neighbours(vectors, range(0, 6000, 20), 10)))
        >= 0.9
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {
        n: [2.0, 2.0, 0.0] if n % 3 == 0 else [1.0, *map(float, rng.integers(-2, 3, 2))]
        for n in range(90)
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [float("nan"), 1.0, 1.0],
        [float("inf"), 1.0, 1.0],
        [9.0, 9.0],
    ]
    input_rows = [
        *vectors.items(),
        *list(vectors.items())[:9],
        *enumerate(invalid_vectors, start=100),
        (None, [9.0] * 3),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, VECTOR_SCHEMA), "vector", "entry", "score"
    )
    with pytest.raises(ValueError, match="both 2 and 3 components"):
        build_index(vectors_df)
    index = build_index(vectors_df.filter("size(embedding) = 3"), list_size=8)
    assert rows(
        search(index, vectors_df, 5, probing=ProbeConfig(width=99, ratio=1e9))
    ) == list(brute_force_neighbours(vectors, vectors, 5))


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors = [
        (0, [1.0]),
        (1, [2.0]),
        (2, [1.0, 1.0]),
        (3, [3.0, 4.0]),
        (5, [0.0, 1.0]),
    ]
    neighbours_df = search_within(
        spark.createDataFrame(vectors, VECTOR_SCHEMA), F.col("vec_id") % 2 == 0, 5
    )
    assert rows(neighbours_df) == [(0, 1, 1, 2), (2, 1, 3, 7), (2, 2, 5, 1)]


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {n: [1.0, n - 1.0] for n in range(count)}
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    assert rows(search(build_index(vectors_df), vectors_df, 20)) == list(
        brute_force_neighbours(vectors, vectors, 20)
    )
