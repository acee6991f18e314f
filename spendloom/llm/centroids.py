"""Balanced centroids, and a proximity graph for approximate nearest-centroid search without an exhaustive scan."""

import numpy as np

from spendloom.llm.sparse import sum_by_column

NEAR_LINKS, NEAR_BLOCKS = 16, 16
POINTS_AT_ONCE = 512
MARKS_AT_ONCE = 1 << 24
LINKS_AT_ONCE = 1 << 19
# Each search step expands one centroid per this many beam slots, so a wider beam does not need more steps.
NODES_PER_EXPANSION = 8
# Approximate speedup per distance of a matrix multiplication over computing each distance individually.
MATMUL_SPEEDUP = 32


def balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Return ``n_clusters`` centroids whose clusters are roughly equal in size.

    The points are recursively bisected by size-constrained 2-means, so dense regions get proportionally more centroids.
    A few iterations of standard k-means then refine the clusters.
    """
    centroids = np.vstack(
        _bisect_clusters(points, n_clusters, np.random.default_rng(seed))
    )
    for _ in range(3):
        assignments = np.concatenate(
            [
                squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in _split_into_chunks(points)
            ]
        )
        cluster_ids, sums = sum_by_column(assignments, points)
        centroids[cluster_ids] = sums / np.bincount(assignments)[cluster_ids, None]
    return centroids


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )


class CentroidGraph:
    """A nearest-neighbour graph over centroids, kept connected by skip links at index offsets 1, 2, 4, ...

    Centroids with adjacent indices tend to be close in space. Each block of centroids therefore looks for neighbours
    only in the nearest few blocks, which avoids computing all pairwise distances for a large graph.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        skip_offsets = 1 << np.arange(len(centroids).bit_length())
        blocks = _split_into_chunks(np.arange(len(centroids)))
        block_means = np.array([centroids[block].mean(axis=0) for block in blocks])
        links = []
        for node_ids, block_distances in zip(
            blocks, squared_distances(block_means, block_means)
        ):
            skip_targets = (node_ids[:, None] + skip_offsets) % len(centroids)
            candidates = np.union1d(
                skip_targets,
                np.concatenate(
                    [blocks[i] for i in np.argsort(block_distances)[:NEAR_BLOCKS]]
                ),
            )
            distances = squared_distances(centroids[node_ids], centroids[candidates])
            np.put_along_axis(
                distances, np.searchsorted(candidates, skip_targets), -np.inf, axis=1
            )
            degree = min(len(skip_offsets) + NEAR_LINKS, len(candidates))
            links.append(
                candidates[
                    np.argpartition(distances, degree - 1, axis=1)[:, :degree]
                ].astype(np.int32)
            )
        self._links = np.vstack(links)

    def __len__(self) -> int:
        return len(self.centroids)

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``beam_width`` nearest centroids found per point, nearest first."""
        beam_width = min(beam_width, len(self))
        n_expand = max(beam_width // NODES_PER_EXPANSION, 1)
        max_chunk_size = (
            min(
                MARKS_AT_ONCE // len(self),
                LINKS_AT_ONCE // (n_expand * self._links.shape[1]),
            )
            + 1
        )
        chunks = _split_into_chunks(points, min(POINTS_AT_ONCE, max_chunk_size))
        beams, distances = zip(
            *(self._beam_search(chunk, beam_width, n_expand) for chunk in chunks)
        )
        return np.vstack(beams), np.sqrt(np.vstack(distances))

    def boundary_lists(
        self,
        points: np.ndarray,
        beam_width: int,
        max_replicas: int,
        closure_factor: float,
    ) -> tuple[np.ndarray, ...]:
        """Return the :meth:`nearest` centroids and a mask assigning each point to up to ``max_replicas`` posting lists.

        After the first, a centroid is selected if it is within ``closure_factor`` times the nearest distance and is
        closer to the point than to every centroid already selected. Nearby centroids are probed together anyway.
        """
        list_ids, distances = self.nearest(points, beam_width)
        selected = distances <= closure_factor * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            centroid_distances = np.linalg.norm(
                self.centroids[list_ids[:, :rank]]
                - self.centroids[list_ids[:, [rank]]],
                axis=2,
            )
            is_redundant = (
                selected[:, :rank] & (centroid_distances < distances[:, [rank]])
            ).any(axis=1)
            selected[:, rank] &= ~is_redundant & (
                selected[:, :rank].sum(axis=1) < max_replicas
            )
        return list_ids, selected

    def _beam_search(
        self, points: np.ndarray, beam_width: int, n_expand: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search, expanding each beam's ``n_expand`` nearest unexpanded centroids per step."""
        entry_nodes = np.arange(beam_width) * len(self) // beam_width
        active = np.arange(len(points))
        beams = np.tile(entry_nodes, (len(points), 1))
        distances = self._measure(
            points, active.repeat(beam_width), beams.ravel()
        ).reshape(beams.shape)
        visited = np.zeros((len(points), len(self)), bool)
        expanded = np.zeros(beams.shape, bool)
        visited[:, entry_nodes] = True
        while len(active):
            frontier_distances = np.where(expanded[active], np.inf, distances[active])
            to_expand = (
                active[:, None],
                np.argpartition(frontier_distances, n_expand - 1, axis=1)[:, :n_expand],
            )
            expanded[to_expand] = True
            neighbours = np.sort(
                self._links[beams[to_expand]].reshape(len(active), -1), axis=1
            )
            is_new = ~visited[active[:, None], neighbours]
            is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            counts = is_new.sum(axis=1)
            point_ids = active.repeat(counts)
            node_ids = neighbours[is_new]
            visited[point_ids, node_ids] = True

            is_filled = np.arange(counts.max()) < counts[:, None]
            candidates = np.zeros(is_filled.shape, int)
            candidate_distances = np.full(is_filled.shape, np.inf, distances.dtype)
            candidates[is_filled], candidate_distances[is_filled] = (
                node_ids,
                self._measure(points, point_ids, node_ids),
            )
            top_indices = np.argpartition(
                np.hstack([distances[active], candidate_distances]),
                beam_width - 1,
                axis=1,
            )[:, :beam_width]
            top_indices += np.arange(len(active))[:, None] * (beam_width + counts.max())
            for current, new in (
                (beams, candidates),
                (distances, candidate_distances),
                (expanded, np.zeros_like(is_filled)),
            ):
                current[active] = np.hstack([current[active], new]).take(top_indices)
            active = active[~expanded[active].all(axis=1)]
        order = np.argsort(distances, axis=1)
        return np.take_along_axis(beams, order, 1), np.take_along_axis(
            distances, order, 1
        )

    def _measure(
        self, points: np.ndarray, point_ids: np.ndarray, node_ids: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance for each point-centroid pair in ``point_ids`` and ``node_ids``."""
        if len(point_ids) * MATMUL_SPEEDUP > len(points) * len(self):
            # Use float64: a float32 matrix product is too imprecise for distances within a tight cluster.
            distance_matrix = squared_distances(
                points.astype(np.float64), self.centroids.astype(np.float64)
            )
            return np.maximum(distance_matrix[point_ids, node_ids], 0).astype(
                np.result_type(points, self.centroids)
            )
        diffs = self.centroids[node_ids] - points[point_ids]
        return np.einsum("ij,ij->i", diffs, diffs)


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters == 1:
        return [points.mean(axis=0)]
    split = len(points) * (n_clusters // 2) // n_clusters
    order = rng.permutation(len(points))
    for _ in range(6):
        order = np.argpartition(
            points
            @ (points[order[split:]].mean(axis=0) - points[order[:split]].mean(axis=0)),
            split,
        )
    return _bisect_clusters(
        points[order[:split]], n_clusters // 2, rng
    ) + _bisect_clusters(points[order[split:]], n_clusters - n_clusters // 2, rng)


def _split_into_chunks(
    points: np.ndarray, chunk_size: int = POINTS_AT_ONCE
) -> list[np.ndarray]:
    return np.array_split(points, len(points) // chunk_size + 1)
