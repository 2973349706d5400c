"""A vantage-point tree (Yianilos, 1993) for batched k-nearest-neighbour search."""

from typing import NamedTuple

import numpy as np

from tarnworks.llm.arrays import slice_by_weight

LEAF_SIZE = 64
# Relative tolerance on lower bounds, so that floating-point error can't prune a true neighbour.
ROUNDING_TOLERANCE = 1e-9


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between corresponding rows."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


class VantageTree(NamedTuple):
    """A complete binary tree, in which node n has the children 2n + 1 and 2n + 2.

    Each node covers a contiguous range of ``ids`` and ``points``. The first half of the range lies
    within the node's radius of its vantage point, and the second half lies outside it.
    ``vantages`` holds the row index of each vantage point.
    """

    ids: np.ndarray
    points: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "VantageTree":
        """Build the tree, splitting at the median rank so duplicate points can't unbalance it."""
        num_internal_nodes = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        order, spans = ids.argsort(), [(0, len(ids))]
        vantages = np.zeros(num_internal_nodes, np.int64)
        radii = np.zeros(num_internal_nodes)
        for node in range(num_internal_nodes):
            start, end = spans[node]
            rows = order[start:end]
            middle = (start + end) // 2
            node_points = points[rows]
            # Choose an outlying vantage point, which gives the widest spread of distances.
            vantages[node] = rows[distances(node_points, node_points[0]).argmax()]
            dists = distances(node_points, points[vantages[node]])
            dist_order = dists.argsort(kind="stable")
            order[start:end], radii[node] = (
                rows[dist_order],
                dists[dist_order[middle - start]],
            )
            spans += [(start, middle), (middle, end)]
        return cls(ids[order], points[order], order.argsort()[vantages], radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and distances for the ``k`` nearest rows found per query.

        Self-matches are excluded. By the triangle inequality, the distance to a node's boundary is
        a lower bound for every point on the other side. That subtree is pruned if ``factor`` times
        the bound exceeds the current k-th distance.
        """
        top_k = _TopKNeighbours(self, query_ids, queries, k)
        # The first pass visits only each query's own leaf, to seed a tight k-th distance.
        for is_first_pass in (True, False):
            all_queries = np.arange(len(queries))
            stack = [(0, 0, len(self.ids), all_queries, np.full(len(queries), -1.0))]
            while stack:
                node, start, end, active, lower_bound = stack.pop()
                is_leaf = node >= len(self.radii)
                in_node = lower_bound < 0
                in_range = ~(factor * lower_bound > top_k.distances[active, -1])
                should_visit = (
                    in_node if is_first_pass else in_range & ~(in_node & is_leaf)
                )
                active = active[should_visit]
                lower_bound = lower_bound[should_visit]
                if len(active) and is_leaf:
                    top_k.offer(active, start, end)
                elif len(active):
                    inner_bound, outer_bound = self._bounds(
                        node, queries[active], lower_bound
                    )
                    middle = (start + end) // 2
                    stack.append((2 * node + 2, middle, end, active, outer_bound))
                    stack.append((2 * node + 1, start, middle, active, inner_bound))
        query_idx, rank = np.nonzero(top_k.rows >= 0)
        neighbour_ids = self.ids[top_k.rows[query_idx, rank]]
        return query_ids[query_idx], neighbour_ids, top_k.distances[query_idx, rank]

    def _bounds(
        self, node: int, queries: np.ndarray, bound: np.ndarray
    ) -> list[np.ndarray]:
        """Return distance lower bounds for both children; negative if the query falls in one."""
        dists = distances(queries, self.points[self.vantages[node]])
        radius = self.radii[node]
        margin = np.abs(dists - radius) - ROUNDING_TOLERANCE * (dists + radius)
        far_bound = np.fmax(np.fmax(margin, 0), bound)
        is_inside = dists < radius
        return [
            np.where(is_inside, bound, far_bound),
            np.where(is_inside, far_bound, bound),
        ]


class _TopKNeighbours:
    """The running top-k neighbours of each query, ordered by distance and then by id."""

    def __init__(
        self, tree: VantageTree, query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._squares = np.square(tree.points).sum(axis=1) * (1 - ROUNDING_TOLERANCE)
        self._query_squares = np.square(queries).sum(axis=1, keepdims=True) * (
            1 - ROUNDING_TOLERANCE
        )
        self.rows = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(self, active: np.ndarray, start: int, end: int) -> None:
        """Merge a leaf's rows into the top-k neighbours of the active queries.

        A matrix product prunes most pairs, and exact distances are computed for the rest.
        """
        ids = self._tree.ids
        points = self._tree.points
        k = self.rows.shape[1]
        dot_products = self._queries[active] @ points[start:end].T
        min_sq_dists = (
            self._query_squares[active] + self._squares[start:end] - 2 * dot_products
        )
        kth_dist = self.distances[active, -1:]
        kth_id = ids[self.rows[active, -1:]]
        # Once a query has k exact duplicates, only duplicates with smaller ids can replace them.
        pruned = (min_sq_dists > np.square(kth_dist)) | (
            (kth_dist == 0) & (ids[start:end] > kth_id)
        )
        query_idx, row_idx = np.nonzero(
            ~pruned & (self._query_ids[active, None] != ids[start:end])
        )
        query_idx, row_idx, dists = (
            active[query_idx],
            row_idx + start,
            np.zeros(len(row_idx)),
        )
        for chunk in slice_by_weight(np.full(len(row_idx), points.shape[1]), 1 << 20):
            dists[chunk] = distances(
                self._queries[query_idx[chunk]], points[row_idx[chunk]]
            )

        updated_queries = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
        row_idx = np.concatenate([self.rows[updated_queries].ravel(), row_idx])
        dists = np.concatenate([self.distances[updated_queries].ravel(), dists])
        order = np.lexsort((ids[row_idx], row_idx < 0, dists, query_idx))
        top_k_idx = order[
            query_idx[order].searchsorted(updated_queries)[:, None] + np.arange(k)
        ]
        self.rows[updated_queries], self.distances[updated_queries] = (
            row_idx[top_k_idx],
            dists[top_k_idx],
        )
