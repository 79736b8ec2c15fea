"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 10


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroid(vectors, centroids)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids[np.unique(_nearest_centroid(vectors, centroids))]


class KMeansTree:
    """Splits a sample until each leaf has at most ``leaf_size`` vectors, or only identical ones.

    Leaf ids are assigned depth first, so leaves with similar ids are close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        # Internal node id -> (first child id, child centroids, child radii).
        self._children: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
        self._leaves: dict[int, int] = {}
        stack, n_nodes = [(0, sample)], 1
        while stack:
            node, vectors = stack.pop()
            k = min(branching, -(-len(vectors) // leaf_size))
            if k < 2 or len(centroids := _fit_kmeans(vectors, k, rng)) < 2:
                self._leaves[node] = len(self._leaves)
                continue
            labels = _nearest_centroid(vectors, centroids)
            clusters = [vectors[labels == child] for child in range(len(centroids))]
            radii = np.array(list(map(self._reach, clusters, centroids)))
            self._children[node] = (n_nodes, centroids, radii)
            stack.extend(enumerate(clusters, n_nodes))
            n_nodes += len(clusters)

    @staticmethod
    def _reach(vectors: np.ndarray, centroid: np.ndarray) -> float:
        """Estimate the cluster radius: the largest offset from the centroid along one direction."""
        variance = ((vectors - centroid) ** 2).sum() / max(vectors.size, 1)
        return np.sqrt(2 * np.log1p(len(vectors)) * variance)

    def __len__(self) -> int:
        return len(self._leaves)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node in self._leaves:
                leaf_ids[rows] = self._leaves[node]
                continue
            first_child, centroids, _ = self._children[node]
            labels = _nearest_centroid(vectors[rows], centroids)
            stack.extend(
                (first_child + child, rows[labels == child]) for child in set(labels)
            )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, prioritised by estimated maximum inner product with the query."""
        queue = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while queue:
            _, node = heapq.heappop(queue)
            if node in self._leaves:
                yield self._leaves[node]
                continue
            first_child, centroids, radii = self._children[node]
            for child, score in enumerate(
                (centroids @ query + query_norm * radii).tolist(), first_child
            ):
                heapq.heappush(queue, (-score, child))
