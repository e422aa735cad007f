"""Nearest-neighbour search within one box of candidates, using an in-memory k-d tree.

Points are rotated onto the candidates' principal axes and split recursively. The rotation gives tight bounding boxes
for correlated features, so most nodes lie beyond a query's k-th neighbour and can be pruned. The rotated coordinates
are used only for pruning; distances are computed from the original coordinates.
"""

from typing import NamedTuple

import numpy as np

LEAF_ROWS = 16

# A large box gets larger leaves, as one matrix product is cheaper than many small steps.
_MAX_LEAVES = 512

# Each query first searches its own subtree of at most this many leaves, to get a tight distance bound.
_NEARBY_LEAVES = 16

# Relative tolerance for rounding error in squared distances between rotated coordinates.
_ROUNDING_TOLERANCE = 1e-11
_PAIRS_PER_BATCH = 1 << 18


class Matches(NamedTuple):
    """Indices and distances of the matched pairs, and the number of point and bounding-box distances computed."""

    query: np.ndarray
    candidate: np.ndarray
    distance: np.ndarray
    n_compared: int


class _Part(NamedTuple):
    """A k-d tree node: candidate indices and their bounding box. Non-leaves split into ``halves`` along ``axis``."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    halves: tuple["_Part", ...] = ()


def find_nearest_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    owners: tuple[np.ndarray, np.ndarray],
    radii: np.ndarray,
    k: int,
) -> Matches:
    """Find each query's ``k`` nearest candidates within its radius, excluding those with the same owner.

    Ties go to the lower candidate index.
    """
    search = _KnnSearch(queries, candidates, owners, radii, k)
    query_idx = np.arange(len(queries))
    leaf_size = max(LEAF_ROWS, -(-len(candidates) // _MAX_LEAVES))
    root = _build_kd_tree(search.offered, np.arange(len(candidates)), leaf_size)
    search.start_nearby(root, query_idx, _NEARBY_LEAVES * leaf_size)
    search.visit(root, query_idx)
    matched_idx, rank = np.nonzero(search.matches < len(candidates))
    return Matches(
        matched_idx,
        search.matches[matched_idx, rank],
        search.distances[matched_idx, rank],
        search.n_compared,
    )


def _build_kd_tree(points: np.ndarray, indices: np.ndarray, leaf_size: int) -> _Part:
    node_points = points[indices]
    if len(indices) <= leaf_size:
        return _Part(indices, node_points.min(axis=0), node_points.max(axis=0))
    axis = node_points.var(axis=0).argmax()
    split = -(-len(indices) // (2 * leaf_size)) * leaf_size
    ordered = indices[np.argpartition(node_points[:, axis], split)]
    left = _build_kd_tree(points, ordered[:split], leaf_size)
    right = _build_kd_tree(points, ordered[split:], leaf_size)
    return _Part(
        indices,
        np.minimum(left.low, right.low),
        np.maximum(left.high, right.high),
        axis,
        (left, right),
    )


class _KnnSearch:
    """Tracks each query's best matches. Unfilled slots hold the radius and the sentinel index ``len(candidates)``."""

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        owners: tuple[np.ndarray, ...],
        radii: np.ndarray,
        k: int,
    ) -> None:
        centroid = candidates.mean(axis=0)
        _, principal_axes = np.linalg.eigh(
            (candidates - centroid).T @ (candidates - centroid)
        )
        self.queries = queries
        self.candidates = candidates
        self.owners = owners
        self.k = k
        self.asking, self.offered = (
            (points - centroid) @ principal_axes for points in (queries, candidates)
        )
        self.room = _ROUNDING_TOLERANCE * (
            _squared_norms(self.asking) + _squared_norms(self.offered).max()
        )
        self.matches = np.full((len(queries), k), len(candidates))
        self.distances = np.repeat(radii[:, None], k, axis=1)
        self.started_in: dict[int, np.ndarray] = {}
        self.n_compared = 0

    def start_nearby(
        self, node: _Part, query_idx: np.ndarray, max_subtree_size: int
    ) -> None:
        """Initialize each query's matches from its own subtree of at most ``max_subtree_size`` candidates."""
        if len(node.rows) <= max_subtree_size:
            self.visit(node, query_idx)
            self.started_in[id(node)] = query_idx
            return
        left, right = node.halves
        is_left = self.asking[query_idx, node.axis] < right.low[node.axis]
        self.start_nearby(left, query_idx[is_left], max_subtree_size)
        self.start_nearby(right, query_idx[~is_left], max_subtree_size)

    def visit(self, node: _Part, query_idx: np.ndarray) -> None:
        """Search a subtree, skipping queries that have already searched it or cannot find a better match in it."""
        if id(node) in self.started_in:
            query_idx = np.setdiff1d(
                query_idx, self.started_in[id(node)], assume_unique=True
            )
        points = self.asking.take(query_idx, axis=0)
        self.n_compared += len(query_idx)
        query_idx = query_idx[
            _squared_norms(points - np.minimum(np.maximum(points, node.low), node.high))
            <= self._reach(query_idx)
        ]
        if not len(query_idx):
            return
        for child in node.halves:
            self.visit(child, query_idx)
        if not node.halves:
            batch_size = max(_PAIRS_PER_BATCH // len(node.rows), 1)
            for start in range(0, len(query_idx), batch_size):
                self._compare(query_idx[start : start + batch_size], node.rows)

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        return self.distances[query_idx, -1] ** 2 + self.room[query_idx]

    def _compare(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        query_points = self.asking[query_idx]
        leaf_points = self.offered[candidate_idx]
        # Squared distances minus the query's squared norm, which is subtracted from the threshold as well.
        partial_dist = query_points @ (-2 * leaf_points.T)
        threshold = self._reach(query_idx) - _squared_norms(query_points)
        partial_dist += _squared_norms(leaf_points)
        self.n_compared += partial_dist.size
        pairs = np.flatnonzero(partial_dist <= threshold[:, None])
        if len(pairs) > 2 * self.k * len(query_idx):
            partial_dist[
                self.owners[0][query_idx, None] == self.owners[1][candidate_idx]
            ] = np.inf
            threshold = np.minimum(
                threshold,
                np.partition(partial_dist, self.k - 1)[:, self.k - 1]
                + self.room[query_idx],
            )
            pairs = np.flatnonzero(partial_dist <= threshold[:, None])
        query_idx = query_idx[pairs // len(candidate_idx)]
        match_idx = candidate_idx[pairs % len(candidate_idx)]
        has_different_owner = self.owners[0][query_idx] != self.owners[1][match_idx]
        if has_different_owner.any():
            self._keep_best(
                query_idx[has_different_owner], match_idx[has_different_owner]
            )

    def _keep_best(self, query_idx: np.ndarray, match_idx: np.ndarray) -> None:
        distance = np.sqrt(
            sum(((self.queries[query_idx] - self.candidates[match_idx]) ** 2).T)
        )
        updated_idx = np.unique(query_idx)
        query_idx = np.append(query_idx, np.repeat(updated_idx, self.k))
        match_idx = np.append(match_idx, self.matches[updated_idx])
        distance = np.append(distance, self.distances[updated_idx])
        order = np.lexsort((match_idx, distance, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(self.k)
        ]
        self.matches[updated_idx], self.distances[updated_idx] = (
            match_idx[top_k],
            distance[top_k],
        )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
