"""Vantage-point tree for batched maximum inner product search over one shard of vectors.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993). The inner
product is not a metric, so vectors are divided by the shard's largest norm `M` and given an extra coordinate that
places them on the unit sphere (Bachrach et al., 2014). A normalized query `q` is then at distance
`sqrt(2 - 2 q.x / (|q| M))` from `x`, and the triangle inequality holds.
"""

from typing import NamedTuple

import numpy as np

from contactlake.llm.arrays import find_run_boundaries

# Relative tolerance for rounding errors, so that the summation order of a matrix product cannot drop tied results.
_ROUNDING_TOLERANCE = 1e-7
_PAIRS_PER_BATCH = 1 << 14


class VantageTree(NamedTuple):
    """Vectors stored in tree order, where each subtree is a contiguous range with its inner half first.

    Node `i` has children `2i + 1` and `2i + 2`. Its vantage point is row `vantages[i]`, and `radii[i]` is the median
    distance from that point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
    """Build a tree by splitting at the median distance from a vantage point until no leaf exceeds `leaf_size`."""
    projected, _ = _project_to_unit_sphere(vectors)
    order = np.argsort(ids, kind="stable")
    ranges, vantages, radii = [(0, len(ids))], [], []
    for node in range((1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1):
        start, end = ranges[node]
        rows = order[start:end]
        middle = (start + end) // 2
        # Use the last row, which is farthest from the parent's vantage point, because outliers give the best splits.
        vantages.append(rows[-1])
        distances = np.linalg.norm(projected[rows] - projected[rows[-1]], axis=1)
        nearest_first = np.argsort(distances, kind="stable")
        order[start:end] = rows[nearest_first]
        radii.append(distances[nearest_first[middle - start]])
        ranges += [(start, middle), (middle, end)]
    return VantageTree(
        ids[order],
        vectors[order],
        np.argsort(order)[np.array(vantages, int)],
        np.array(radii, float),
    )


class TreeSearch:
    """Finds the top `k` rows of a tree by inner product for each query, excluding rows with the query's own id.

    A subtree is pruned when `pruning_factor` times its triangle-inequality lower bound exceeds the distance to the
    query's `k`-th best row. A factor of 1 gives exact results.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        pruning_factor: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._factor = pruning_factor
        self._scale = (
            np.linalg.norm(queries, axis=1) * _project_to_unit_sphere(tree.vectors)[1]
        )
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0
        # The first pass visits only the leaf containing each query, to get an initial search radius for pruning.
        self._first_leaf = np.full(len(queries), -1)
        for descend_only in (True, False):
            self._visit(
                0,
                0,
                len(tree.ids),
                np.arange(len(queries)),
                np.zeros(len(queries)),
                descend_only,
            )

    def _visit(
        self,
        node: int,
        start: int,
        end: int,
        query_indices: np.ndarray,
        lower_bounds: np.ndarray,
        descend_only: bool,
    ) -> None:
        """Search a subtree for the given queries, where `lower_bounds` bounds each one's distance to any row in it."""
        if descend_only:
            should_visit = (lower_bounds == 0) & (self._first_leaf[query_indices] < 0)
        else:
            search_radii = self._distance(query_indices, self.scores[query_indices, -1])
            should_visit = (
                self._factor * (lower_bounds - _ROUNDING_TOLERANCE) <= search_radii
            ) & (self._first_leaf[query_indices] != node)
        query_indices = query_indices[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(query_indices):
            return
        if node >= len(self._tree.radii):
            self._scan(start, end, query_indices)
            if descend_only:
                self._first_leaf[query_indices] = node
            return
        vantage = self._tree.vectors[self._tree.vantages[node]]
        margins = (
            self._distance(query_indices, self._queries[query_indices] @ vantage)
            - self._tree.radii[node]
        )
        middle = (start + end) // 2
        self._visit(
            2 * node + 1,
            start,
            middle,
            query_indices,
            np.maximum(lower_bounds, margins),
            descend_only,
        )
        self._visit(
            2 * node + 2,
            middle,
            end,
            query_indices,
            np.maximum(lower_bounds, -margins),
            descend_only,
        )

    def _distance(self, query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert inner products to distances between queries and rows scaled to the unit sphere."""
        return np.sqrt(np.maximum(0, 2 - 2 * scores / self._scale[query_indices]))

    def _scan(self, start: int, end: int, query_indices: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact scores for rows that may enter the top `k`."""
        self.comparisons += len(query_indices) * (end - start)
        ids_differ = self._query_ids[query_indices, None] != self._tree.ids[start:end]
        approx_scores = np.where(
            ids_differ,
            self._queries[query_indices] @ self._tree.vectors[start:end].T,
            -np.inf,
        )
        kth_best = np.partition(
            np.hstack([approx_scores, self.scores[query_indices]]), -self._k, axis=1
        )[:, -self._k]
        query_positions, row_positions = np.nonzero(
            ids_differ
            & (
                approx_scores
                >= (kth_best - _ROUNDING_TOLERANCE * self._scale[query_indices])[
                    :, None
                ]
            )
        )
        for offset in range(0, len(query_positions), _PAIRS_PER_BATCH):
            self._offer(
                query_indices[query_positions[offset : offset + _PAIRS_PER_BATCH]],
                start + row_positions[offset : offset + _PAIRS_PER_BATCH],
            )

    def _offer(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        # cumsum has a fixed summation order, so identical vectors get identical scores in every shard.
        exact_scores = np.cumsum(
            self._queries[query_indices] * self._tree.vectors[row_indices], axis=1
        )[:, -1]
        unique_queries = np.unique(query_indices)
        group_keys = np.concatenate([np.repeat(unique_queries, self._k), query_indices])
        scores = np.concatenate([self.scores[unique_queries].ravel(), exact_scores])
        ids = np.concatenate(
            [self.ids[unique_queries].ravel(), self._tree.ids[row_indices]]
        )
        order = np.lexsort((ids, -scores, group_keys))
        top_k = order[
            find_run_boundaries(group_keys[order])[:-1, None] + np.arange(self._k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors mapped onto a unit sphere with one extra dimension, and the maximum norm used for scaling."""
    norms = np.linalg.norm(vectors, axis=1)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )
