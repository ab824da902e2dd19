"""Centroids and their search graph: the part of a vector index replicated to every task."""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 12
_SPLIT_STEPS = 8
_BALANCE_STEPS = 6
_BATCH_ROWS = 256
# Added to distances before taking ratios, to avoid dividing by zero for points on a centroid.
NEAR_ZERO = 1e-3


def fit_balanced_centroids(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids so that nearest-centroid assignment gives clusters of roughly equal size.

    Centroids have one extra dimension, in which all points are 0. It acts as a size penalty:
    increasing it for an oversized cluster adds the same squared distance to every point.
    """
    centroids = _append_zero_dimension(_bisecting_kmeans(points, n_lists))
    target_size = len(points) / n_lists
    for _ in range(_BALANCE_STEPS):
        list_ids, distances = _find_nearest_centroids(
            _append_zero_dimension(points), centroids, 2
        )
        sizes = np.bincount(list_ids[:, 0], minlength=n_lists)
        margin = np.mean(distances[:, -1] ** 2 - distances[:, 0] ** 2)
        penalties = centroids[:, -1] ** 2 + margin / 2 * np.log(
            (sizes + 1) / (target_size + 1)
        )
        centroids[:, -1] = np.sqrt(penalties - penalties.min())
    return centroids


def _bisecting_kmeans(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Return the means of ``n_lists`` equal-sized clusters found by recursive 2-means splits."""
    if n_lists == 1:
        return points.mean(axis=0, keepdims=True)
    n_left = n_lists // 2
    split_index = len(points) * n_left // n_lists
    centred = points - points.mean(axis=0)
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        (_bisecting_kmeans(left, n_left), _bisecting_kmeans(right, n_lists - n_left))
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids, with long-range links at fixed index strides."""

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def of(centroids: np.ndarray) -> "CentroidGraph":
        """Build the graph from balanced centroids. Stride-1 links keep every node reachable."""
        nearest, _ = _find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)
        strides = 4 ** np.arange((len(centroids).bit_length() + 1) // 2)
        skip_links = (np.arange(len(centroids))[:, None] + strides) % len(centroids)
        return CentroidGraph(
            centroids, np.sort(np.hstack((nearest, skip_links)), axis=1)
        )

    def assign(
        self, points: np.ndarray, max_distance_ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to inverted lists, returning parallel arrays of row indices and list ids.

        Each point is assigned to its nearest centroid and replicated to centroids up to
        ``max_distance_ratio`` times as far. A candidate is pruned if it is closer to an already
        assigned centroid than to the point, since those lists tend to be probed together.
        """
        list_ids, distances = _find_nearest_centroids(
            _append_zero_dimension(points), self.centroids, max_replicas
        )
        is_assigned = distances <= max_distance_ratio * distances[:, :1]
        directions = self.centroids[list_ids, :-1]
        directions /= np.linalg.norm(directions, axis=2, keepdims=True) + NEAR_ZERO
        for rank in range(1, list_ids.shape[1]):
            for closer_rank in range(rank):
                deltas = directions[:, rank] - directions[:, closer_rank]
                is_redundant = np.linalg.norm(deltas, axis=1) < distances[:, rank]
                is_assigned[:, rank] &= ~(is_assigned[:, closer_rank] & is_redundant)
        return np.nonzero(is_assigned)[0], list_ids[is_assigned]

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's ``beam`` approximate nearest centroids using beam search.

        Returns the centroid ids and their distances as ratios to the smallest distance found.
        """
        starts = range(0, len(points), _BATCH_ROWS)
        results = (
            self._walk(
                _append_zero_dimension(points[start : start + _BATCH_ROWS]), beam
            )
            for start in starts
        )
        list_ids, distances = map(np.vstack, zip(*results))
        return list_ids, (distances + NEAR_ZERO) / (distances[:, :1] + NEAR_ZERO)

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search until every node in each point's beam is expanded."""
        rows = np.arange(len(points))[:, None]
        visited = np.zeros((len(points), len(self.centroids)), bool)
        expanded = visited.copy()
        nodes = np.zeros((len(points), min(beam, len(self.centroids))), np.int64)
        distances = np.full(nodes.shape, np.inf)
        distances[:, 0], visited[:, 0] = (
            np.linalg.norm(points - self.centroids[0], axis=1),
            True,
        )
        while (unexpanded := ~expanded[rows, nodes]).any():
            current = nodes[rows, unexpanded.argmax(axis=1, keepdims=True)]
            neighbours = self.links[current[:, 0]]
            is_new = ~visited[rows, neighbours] & (
                np.diff(neighbours, axis=1, prepend=-1) > 0
            )
            expanded[rows, current] = visited[rows, neighbours] = True
            neighbour_distances = np.full(neighbours.shape, np.inf)
            deltas = self.centroids[neighbours[is_new]] - points[np.nonzero(is_new)[0]]
            neighbour_distances[is_new] = np.linalg.norm(deltas, axis=1)
            candidate_distances = np.hstack((distances, neighbour_distances))
            top_indices = np.argsort(candidate_distances, axis=1, kind="stable")[
                :, : nodes.shape[1]
            ]
            nodes = np.hstack((nodes, neighbours))[rows, top_indices]
            distances = candidate_distances[rows, top_indices]
        return nodes, distances


def _append_zero_dimension(points: np.ndarray) -> np.ndarray:
    return np.column_stack((points, np.zeros(len(points))))


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroid ids and their distances, nearest first."""
    k, results = min(k, len(centroids)), []
    centroid_sq_norms = np.square(centroids).sum(axis=1)
    for start in range(0, len(points), _BATCH_ROWS):
        batch = points[start : start + _BATCH_ROWS]
        sq_distances = (
            np.square(batch).sum(axis=1)[:, None]
            + centroid_sq_norms
            - 2 * batch @ centroids.T
        )
        nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(sq_distances, nearest, axis=1).argsort(axis=1)
        nearest = np.take_along_axis(nearest, order, axis=1)
        results.append(
            (
                nearest,
                np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1).clip(0)),
            )
        )
    return tuple(map(np.vstack, zip(*results)))
