"""Blocking for nearest-neighbour search: assign each point a home block and find the other blocks to probe.

Each frequent category combination gets dedicated blocks, partitioned by the numeric features, so the distance to
such a block is exact. The remaining combinations share mixed blocks. Rare values, such as typos and pasted notes,
map to one code that matches nothing; the few points that share a rare value are compared in a side block for it.
"""

from collections.abc import Iterator

import numpy as np

from keepline.learning.kd_tree import RARE_CATEGORY_CODE, KdTree, nearest

# Minimum count in the sample for a value or combination to be considered frequent.
_MIN_OCCURRENCES = 3
# Minimum squared distance between points with different category combinations.
_MIN_MISMATCH_DISTANCE = 1.0


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each distinct row of ``keys``, as bytes, with the indices where it occurs."""
    order = np.lexsort([np.arange(len(keys)), *keys.T[::-1]])
    group_starts = np.flatnonzero(np.diff(keys[order], axis=0).any(axis=1)) + 1
    return (
        (keys[indices[0]].tobytes(), indices)
        for indices in np.split(order, group_starts)
        if len(indices)
    )


class BlockPartitioner:
    """Partitions points into blocks of about ``leaf_size`` sample points each. Mixed blocks have the lowest ids."""

    def __init__(self, sample: np.ndarray, n_codes: int, leaf_size: int):
        self.n_codes, self._sample = n_codes, sample
        code_counts = (
            np.unique(column, return_counts=True) for column in sample[:, :n_codes].T
        )
        self._common_codes = [
            np.append(codes[counts >= _MIN_OCCURRENCES], -1)
            for codes, counts in code_counts
        ]

        routed_sample = self.routed(sample)
        frequent_groups = {
            key: rows
            for key, rows in _group_indices_by_key(routed_sample[:, :n_codes])
            if len(rows) >= _MIN_OCCURRENCES
        }
        mixed_points = np.delete(
            routed_sample,
            np.concatenate([np.empty(0, np.intp), *frequent_groups.values()]),
            axis=0,
        )
        self._mixed = KdTree(mixed_points, n_codes, leaf_size)
        self._pure, block_offset = {}, self._mixed.n_nodes
        for key, rows in frequent_groups.items():
            self._pure[key] = block_offset, KdTree(
                routed_sample[rows], n_codes, leaf_size
            )
            block_offset += self._pure[key][1].n_nodes
        self._n_side_blocks = len(sample) // leaf_size + 1

    def routed(self, points: np.ndarray) -> np.ndarray:
        """Return a copy of the points with infrequent codes replaced by ``RARE_CATEGORY_CODE``."""
        routed_points = points.copy()
        for column, common_codes in zip(
            routed_points.T, self._common_codes, strict=False
        ):
            column[~np.isin(column, common_codes)] = RARE_CATEGORY_CODE
        return routed_points

    def homes(self, routed_points: np.ndarray) -> np.ndarray:
        home_block_ids = np.empty(len(routed_points), np.int32)
        for key, rows in _group_indices_by_key(routed_points[:, : self.n_codes]):
            block_offset, tree = self._pure.get(key, (0, self._mixed))
            home_block_ids[rows] = block_offset + tree.home_leaves(routed_points[rows])
        return home_block_ids

    def side_blocks(self, points: np.ndarray) -> np.ndarray:
        """Return (point index, side block id) pairs for each point's rare values. Side block ids are negative."""
        rows, columns = np.nonzero(
            self.routed(points)[:, : self.n_codes] == RARE_CATEGORY_CODE
        )
        block_ids = (
            -1
            - (points[rows, columns].astype(np.int64) + columns) % self._n_side_blocks
        )
        return np.unique(np.column_stack([rows, block_ids]), axis=0)

    def tightened(self, points: np.ndarray, sq_radii: np.ndarray, k: int) -> np.ndarray:
        """Cap the search radii of points with few similar points in their home block, using their ``k`` nearest in the sample."""
        is_isolated = sq_radii >= _MIN_MISMATCH_DISTANCE
        sq_radii = sq_radii.copy()
        if is_isolated.any() and len(self._sample):
            sq_radii[is_isolated] = nearest(
                points[is_isolated],
                self._sample,
                self.n_codes,
                k + 1,
                sq_radii[is_isolated],
            )[0][:, -1]
        return sq_radii

    def is_mixed(self, block_id: int) -> bool:
        return block_id < self._mixed.n_nodes


class BlockBounds:
    """Bounding boxes of the routed points actually assigned to each block. ``numbers`` holds the block ids."""

    def __init__(
        self,
        partitioner: BlockPartitioner,
        numbers: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ):
        self.blocks, self._numbers = partitioner, numbers
        self._index = KdTree(lower, partitioner.n_codes, leaf_size=1, upper=upper)

    def in_reach(
        self, points: np.ndarray, sq_radii: np.ndarray, home_block_id: int
    ) -> np.ndarray:
        """Return (point index, block id) pairs for other blocks that may hold a neighbour within the point's squared radius."""
        probes = [np.empty((0, 2), np.int64)]
        for leaf, candidate_rows in self._index.leaves_in_reach(
            self.blocks.routed(points), sq_radii
        ):
            for block_id in self._numbers[self._index.members[leaf]]:
                categories_differ = self.blocks.is_mixed(
                    block_id
                ) and not self.blocks.is_mixed(home_block_id)
                rows = (
                    candidate_rows[sq_radii[candidate_rows] >= _MIN_MISMATCH_DISTANCE]
                    if categories_differ
                    else candidate_rows
                )
                if block_id != home_block_id:
                    probes.append(np.column_stack([rows, np.full(len(rows), block_id)]))
        return np.concatenate(probes)
