"""In-memory part of the vector index: balanced centroids and a proximity graph for searching them.

All vectors are L2-normalized. Distances are squared Euclidean, which ranks the same as cosine distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Epsilon added to every distance, so that ratios stay finite when a vector coincides with a centroid.
_MIN_DISTANCE = 1e-9
_MAX_BLOCK_ELEMENTS = 1 << 22
_NEAR_EDGES, _RANDOM_EDGES = 16, 4
_MIN_BEAM_WIDTH = 32
_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class CentroidGraph:
    """One centroid per posting list, with adjacency lists for graph search."""

    centroids: np.ndarray
    edges: np.ndarray

    def lists_for(self, vectors: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Return the ``replicas`` nearest posting lists per vector, with -1 for those it is not assigned to.

        Besides its nearest list, a vector is replicated to lists whose centroid is within ``ratio`` times
        the nearest distance. A candidate is pruned if it is closer to an already selected centroid than
        to the vector.
        """
        nearest_ids = _nearest_centroids(vectors, self.centroids, replicas)
        candidates = self.centroids[nearest_ids]
        distances = _cosine_to_distance(np.einsum("vd,vrd->vr", vectors, candidates))
        is_occluded = (
            _cosine_to_distance(candidates @ candidates.transpose(0, 2, 1))
            < distances[:, :, None]
        )
        is_selected = distances <= ratio * distances[:, :1]
        for rank in range(1, nearest_ids.shape[1]):
            is_selected[:, rank] &= ~(
                is_occluded[:, rank, :rank] & is_selected[:, :rank]
            ).any(axis=1)
        return np.where(is_selected, nearest_ids, -1)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest posting lists found by beam search and their distances, nearest first."""
        beam_width = max(k, _MIN_BEAM_WIDTH)
        beam, distances = np.zeros(0, int), np.zeros(0)
        visited = frontier = np.unique(
            np.linspace(0, len(self.centroids) - 1, _MIN_BEAM_WIDTH).astype(int)
        )
        while len(frontier):
            candidates = np.concatenate([beam, frontier])
            distances = np.concatenate(
                [distances, _cosine_to_distance(self.centroids[frontier] @ query)]
            )
            top_indices = np.argsort(distances, kind="stable")[:beam_width]
            added_to_beam = candidates[top_indices[top_indices >= len(beam)]]
            beam = candidates[top_indices]
            distances = distances[top_indices]
            frontier = np.setdiff1d(self.edges[added_to_beam], visited)
            visited = np.concatenate([visited, frontier])
        return beam[:k], distances[:k]


def fit_centroids(sample: np.ndarray, num_lists: int) -> CentroidGraph:
    """Fit up to ``num_lists`` centroids, initialized from equal-sized clusters of ``sample`` and refined by k-means."""
    rng = np.random.default_rng(0)
    centroids = np.unique(list(_balanced_centroids(sample, num_lists, rng)), axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = _MIN_DISTANCE * centroids
        np.add.at(sums, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = l2_normalize(sums)
    centroids = centroids[np.unique(_nearest_centroids(sample, centroids, 1))]

    # Ring edges make every centroid reachable, and random edges keep search paths short.
    ring_edges = np.roll(np.arange(len(centroids)), -1)[:, None]
    random_edges = rng.integers(len(centroids), size=(len(centroids), _RANDOM_EDGES))
    return CentroidGraph(
        centroids,
        np.hstack(
            [
                _nearest_centroids(centroids, centroids, _NEAR_EDGES + 1),
                ring_edges,
                random_edges,
            ]
        ),
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length."""
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _balanced_centroids(
    vectors: np.ndarray, num_lists: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Recursively bisect the vectors with size-constrained 2-means, yielding one centroid per posting list."""
    if num_lists == 1:
        yield l2_normalize(vectors.mean(axis=0) + _MIN_DISTANCE * vectors[0])
        return
    split_index = len(vectors) * (num_lists // 2) // num_lists
    direction = rng.normal(size=vectors.shape[1])
    for _ in range(_KMEANS_ITERATIONS):
        lower, upper = np.split(vectors[np.argsort(vectors @ direction)], [split_index])
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    yield from _balanced_centroids(lower, num_lists // 2, rng)
    yield from _balanced_centroids(upper, num_lists - num_lists // 2, rng)


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    block_rows = max(_MAX_BLOCK_ELEMENTS // len(centroids), 1)
    block_results = []
    for start in range(0, len(vectors), block_rows):
        neg_similarity = -(vectors[start : start + block_rows] @ centroids.T)
        top_k = np.argpartition(neg_similarity, k - 1, axis=1)[:, :k]
        block_results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(neg_similarity, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(block_results)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * cosines, 0) + _MIN_DISTANCE
