"""A k-d tree over categorical and numeric features, used for nearest-neighbour search within a task.

Each point has ``n_codes`` category codes followed by numeric features. Distances are squared Euclidean distances
between one-hot vectors: two different values add 2, and a value compared with a missing one (code -1) adds 1.
"""

from collections.abc import Iterator

import numpy as np

# Sentinel for all rare category values during block assignment. Treated as unequal to every code, including itself.
RARE_CATEGORY_CODE = float(2**31)
_LEAF_SIZE = 96


def _choose_split(
    columns: np.ndarray, varying_dims: np.ndarray, n_codes: int
) -> tuple[int, float] | None:
    """Return the dimension that best separates the points and its median threshold, or None if no dimension varies."""
    if not len(varying_dims):
        return None
    columns, n = columns[varying_dims], columns.shape[1]
    sorted_values = np.sort(columns, axis=1)
    n_below_max = (sorted_values < sorted_values[:, -1:]).sum(axis=1)
    thresholds = sorted_values[
        np.arange(len(varying_dims)), np.minimum((n - 1) // 2, n_below_max - 1)
    ]
    left_mask = columns <= thresholds[:, None]
    left_fraction = left_mask.sum(axis=1) / n
    balance = left_fraction * (1 - left_fraction)
    covariance = (
        (columns * left_mask).sum(axis=1) - left_fraction * columns.sum(axis=1)
    ) / n
    best = np.argmax(
        np.where(varying_dims < n_codes, 2 * balance, covariance**2 / balance)
    )
    return int(varying_dims[best]), thresholds[best]


class KdTree:
    """A k-d tree with at most ``leaf_size`` points per leaf and a tight bounding box for each node.

    If ``upper`` is given, the tree indexes boxes with ``points`` as lower corners and ``upper`` as upper corners.
    """

    def __init__(
        self,
        points: np.ndarray,
        n_codes: int,
        leaf_size: int,
        upper: np.ndarray | None = None,
    ):
        self.n_codes, self.n_nodes = n_codes, 1
        self.boxes, self.splits, self.members = {}, {}, {}
        columns = np.ascontiguousarray(points.T)
        stack = [(0, np.arange(len(points)))] if len(points) else []
        while stack:
            node, point_idx = stack.pop()
            node_columns = columns.take(point_idx, axis=1)
            low = node_columns.min(axis=1)
            high = node_columns.max(axis=1)
            self.boxes[node] = (
                low[:, None],
                (high if upper is None else upper[point_idx].max(axis=0))[:, None],
            )
            split = (
                _choose_split(node_columns, np.flatnonzero(low < high), n_codes)
                if len(point_idx) > leaf_size
                else None
            )
            if split is None:
                self.members[node] = point_idx
                continue
            dimension, threshold = split
            left_mask = node_columns[dimension] <= threshold
            self.splits[node] = (dimension, threshold, self.n_nodes)
            stack += [
                (self.n_nodes, point_idx[left_mask]),
                (self.n_nodes + 1, point_idx[~left_mask]),
            ]
            self.n_nodes += 2

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf whose region contains each query."""
        leaf_ids = np.zeros(len(queries), dtype=np.int32)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            if node not in self.splits:
                leaf_ids[query_idx] = node
            elif len(query_idx):
                dimension, threshold, left = self.splits[node]
                left_mask = queries[query_idx, dimension] <= threshold
                stack += [
                    (left, query_idx[left_mask]),
                    (left + 1, query_idx[~left_mask]),
                ]
        return leaf_ids

    def leaves_in_reach(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries within squared radius ``reach`` of its box. ``reach`` may shrink between yields."""
        columns = np.ascontiguousarray(queries.T)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            query_idx = query_idx[
                self._distances_to_box(
                    columns.take(query_idx, axis=1), *self.boxes[node]
                )
                <= reach[query_idx]
            ]
            if len(query_idx) and node in self.splits:
                left = self.splits[node][2]
                stack += [(left, query_idx), (left + 1, query_idx)]
            elif len(query_idx):
                yield node, query_idx

    def _distances_to_box(
        self, columns: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        axis_dist = np.maximum(np.maximum(low - columns, columns - high), 0.0)
        numeric_dist = (axis_dist[self.n_codes :] ** 2).sum(axis=0)
        if not self.n_codes:
            return numeric_dist
        code_dims = slice(self.n_codes)
        mismatch_cost = (columns[code_dims] >= 0) * 1.0 + (low[code_dims] > -1)
        is_mismatch = (axis_dist[code_dims] > 0) | (
            columns[code_dims] == RARE_CATEGORY_CODE
        )
        return (is_mismatch * mismatch_cost).sum(axis=0) + numeric_dist


def _distances(queries: np.ndarray, targets: np.ndarray, n_codes: int) -> np.ndarray:
    categorical_dist, numeric_dist = np.zeros((2, len(queries), len(targets)))
    for dimension, (query_values, target_values) in enumerate(
        zip(queries.T[:, :, None], targets.T, strict=True)
    ):
        if dimension >= n_codes:
            numeric_dist += (query_values - target_values) ** 2
        elif (is_mismatch := query_values != target_values).any():
            categorical_dist += is_mismatch * (
                (query_values >= 0) * 1.0 + (target_values >= 0)
            )
    return categorical_dist + numeric_dist


def _drop_constant_categories(
    queries: np.ndarray, targets: np.ndarray, n_codes: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Drop constant categorical dimensions, which do not affect distances. In most blocks all of them are constant."""
    constant_dims = np.flatnonzero(
        np.ptp(np.vstack([queries[:, :n_codes], targets[:, :n_codes]]), axis=0) == 0
    )
    return (
        np.delete(queries, constant_dims, axis=1),
        np.delete(targets, constant_dims, axis=1),
        n_codes - len(constant_dims),
    )


def _select_k_nearest(distances: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k`` smallest ``distances`` with their ``indices`` as imaginary parts, breaking ties by position."""
    row_idx = np.arange(len(distances))
    top_k = np.empty((len(distances), min(k, len(indices))), dtype=complex)
    for neighbours in top_k.T:
        min_idx = distances.argmin(axis=1)
        neighbours.real, neighbours.imag = distances[row_idx, min_idx], indices[min_idx]
        distances[row_idx, min_idx] = np.inf
    return top_k


def nearest(
    queries: np.ndarray,
    targets: np.ndarray,
    n_codes: int,
    k: int,
    reach: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and indices of each query's ``k`` nearest targets within squared radius ``reach``.

    Ties are broken by target index. Missing neighbours are padded with index ``len(targets)``.
    """
    queries, targets, n_codes = _drop_constant_categories(queries, targets, n_codes)
    tree = KdTree(targets, n_codes, _LEAF_SIZE)
    # Complex numbers sort by real part, then imaginary part: by distance, then index.
    top_k = np.empty((len(queries), k), dtype=complex)
    top_k.real, top_k.imag = np.reshape(reach, (-1, 1)), len(targets)

    def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
        target_idx = tree.members[leaf]
        candidates = _select_k_nearest(
            _distances(queries[query_idx], targets[target_idx], n_codes), target_idx, k
        )
        top_k[query_idx] = np.sort(np.hstack([top_k[query_idx], candidates]), axis=1)[
            :, :k
        ]

    leaf_ids = tree.home_leaves(queries)
    sort_order = np.argsort(leaf_ids, kind="stable")
    leaves, starts = np.unique(leaf_ids[sort_order], return_index=True)
    for leaf, query_idx in zip(leaves, np.split(sort_order, starts[1:]), strict=False):
        search_leaf(leaf, query_idx)
    for leaf, query_idx in tree.leaves_in_reach(queries, top_k.real[:, -1]):
        search_leaf(leaf, query_idx[leaf_ids[query_idx] != leaf])
    return top_k.real, top_k.imag.astype(np.int64)
