"""The small, in-memory part of a posting-list index: balanced centroids and a graph to search them.

Vectors are scaled into the unit ball and augmented with one extra dimension so that they lie on the unit sphere.
Queries are zero in that dimension. This reduces maximum inner product search to nearest-neighbour search, regardless
of the vectors' norms (Bachrach et al., 2014).
"""

import numpy as np

_DEGREE = 24
_BEAM_WIDTH = 48
_ENTRY_POINTS = 32
_SPLIT_PASSES = 8
_CANDIDATES_PER_REPLICA = 4
_MAX_ROWS_PER_CHUNK = 512


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.finfo(float).tiny
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-12))


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, in ascending order of value."""
    k = min(k, values.shape[1])
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices,
        np.argsort(np.take_along_axis(values, indices, 1), axis=1, kind="stable"),
        1,
    )


def balanced_clusters(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Split points into ``num_clusters`` equal-sized clusters using bisecting k-means with proportional splits."""
    if num_clusters == 1:
        return [points]
    num_left = num_clusters // 2
    split = len(points) * num_left // num_clusters
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_PASSES):
        points = points[np.argsort(points @ direction, kind="stable")]
        direction = points[split:].mean(axis=0) - points[:split].mean(axis=0)
    return balanced_clusters(points[:split], num_left) + balanced_clusters(
        points[split:], num_clusters - num_left
    )


class CentroidGraph:
    """A search graph of centroids fitted to ``sample``. No vector's norm, sampled or not, may exceed ``max_norm``.

    Each centroid links to its nearest neighbours. Skip links at index offsets 1, 2, 4, ... make every centroid
    reachable in a few hops.
    """

    def __init__(self, sample: np.ndarray, max_norm: float, num_lists: int):
        self.dimension = sample.shape[1]
        self._longest = max_norm
        clusters = balanced_clusters(self._lift(sample), num_lists)
        self.centroids = _l2_normalise(
            np.array([cluster.mean(axis=0) for cluster in clusters])
        )
        chunks = np.split(
            self.centroids, range(_MAX_ROWS_PER_CHUNK, num_lists, _MAX_ROWS_PER_CHUNK)
        )
        knn_links = np.concatenate(
            [
                _smallest_k_indices(-chunk @ self.centroids.T, _DEGREE + 1)
                for chunk in chunks
            ]
        )
        skip_links = (
            np.arange(num_lists)[:, None] + 2 ** np.arange(num_lists.bit_length())
        ) % num_lists
        self.links = np.hstack([knn_links, skip_links]).astype(np.int32)
        self._sure_members = np.bincount(
            self.assign(sample, replicas=1, closure=1)[1], minlength=num_lists
        )

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )

    def distances(
        self, query: np.ndarray, list_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return _cosine_to_euclidean(
            self.centroids[list_ids, :-1] @ _l2_normalise(query)
        )

    def assign(
        self, vectors: np.ndarray, replicas: int, closure: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists and return parallel arrays of row indices and list ids.

        Each vector goes to its nearest list, or to up to ``replicas`` lists in total if it is near a cluster boundary.
        An additional list must be at most ``closure`` times as far as the nearest. It is pruned if it is closer to an
        already selected list than to the vector, since a query that probes one of those two tends to probe both.
        """
        row_indices, list_ids = [], []
        for offset in range(0, len(vectors), _MAX_ROWS_PER_CHUNK):
            cosines = (
                self._lift(vectors[offset : offset + _MAX_ROWS_PER_CHUNK])
                @ self.centroids.T
            )
            nearest = _smallest_k_indices(-cosines, _CANDIDATES_PER_REPLICA * replicas)
            dists = _cosine_to_euclidean(np.take_along_axis(cosines, nearest, 1))
            candidates = self.centroids[nearest]
            occludes = (
                _cosine_to_euclidean(candidates @ candidates.transpose(0, 2, 1))
                < dists[:, None, :]
            )
            selected = dists <= closure * dists[:, :1]
            for rank in range(1, nearest.shape[1]):
                closer = selected[:, :rank]
                selected[:, rank] &= (closer.sum(axis=1) < replicas) & ~(
                    closer & occludes[:, :rank, rank]
                ).any(axis=1)
            row_indices.append(offset + np.nonzero(selected)[0])
            list_ids.append(nearest[selected])
        return np.concatenate(row_indices), np.concatenate(list_ids)

    def select(
        self, query: np.ndarray, max_ratio: float, min_vectors: int = 0
    ) -> np.ndarray:
        """Return the posting lists to probe: all those at most ``max_ratio`` times as far from the query as the
        nearest, plus the next nearest until the lists are guaranteed to contain ``min_vectors`` vectors.

        The beam search expands every centroid within that ratio or among the ``_BEAM_WIDTH`` nearest visited so far.
        """
        visited = np.empty(0, np.int32)
        dists = np.empty(0)
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        candidate_ids = np.linspace(
            0, len(self.centroids) - 1, _ENTRY_POINTS, dtype=np.int32
        )
        while len(new_ids := np.unique(candidate_ids[~is_visited[candidate_ids]])):
            is_visited[new_ids] = True
            visited = np.append(visited, new_ids)
            dists = np.append(dists, self.distances(query, new_ids))
            radius = max(max_ratio * dists.min(), np.sort(dists)[:_BEAM_WIDTH][-1])
            frontier = visited[(dists <= radius) & ~is_expanded[visited]]
            is_expanded[frontier], candidate_ids = True, self.links[frontier]
        order = np.argsort(dists)
        sizes = self._sure_members[visited[order]]
        return visited[order][
            (dists[order] <= max_ratio * dists.min())
            | (np.cumsum(sizes) - sizes < min_vectors)
        ]
