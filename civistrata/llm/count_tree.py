"""A packed R-tree over count vectors, and a similarity join between two such trees.

Two sets with ``a`` and ``b`` shingles in a group share at most ``min(a, b)`` of them, so the sum of the element-wise
minima of their count vectors is an upper bound on their overlap. The same sum over the upper corners of two bounding
boxes bounds every pair in their subtrees (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).
"""

from dataclasses import dataclass

import numpy as np

from civistrata.llm.shingles import SimilarityConfig

FAN_OUT = 8
PAIRS_PER_STEP = 2048


@dataclass(frozen=True)
class Boxes:
    """Bounding boxes for one tree level: each node's upper corner and the min and max set size in its subtree."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.upper)

    def parents(self) -> "Boxes":
        """Build the parent level, where node ``i`` covers up to ``FAN_OUT`` children starting at ``i * FAN_OUT``."""
        child_offsets = np.arange(0, len(self), FAN_OUT)
        return Boxes(
            np.maximum.reduceat(self.upper, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def _compute_leaf_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading: sort by the dimension with the widest range, split into full subtrees, recurse."""
    if len(indices) <= FAN_OUT:
        return indices
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim])]
    return np.concatenate(
        [
            _compute_leaf_order(points, indices[i : i + subtree_size])
            for i in range(0, len(indices), subtree_size)
        ]
    )


class CountTree:
    """An R-tree that indexes each row of ``vectors`` as a point."""

    def __init__(self, vectors: np.ndarray):
        set_sizes = vectors.sum(axis=1, dtype=np.int64)
        self.rows = _compute_leaf_order(
            np.column_stack([vectors, set_sizes]), np.arange(len(vectors))
        )
        downcast_vectors = vectors[self.rows].astype(np.min_scalar_type(vectors.max()))
        self.levels = [
            Boxes(downcast_vectors, set_sizes[self.rows], set_sizes[self.rows])
        ]
        while len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].parents())

    def level(self, height: int) -> Boxes:
        """Return the nodes at ``height`` above the leaves, clamped to the root level."""
        return self.levels[min(height, len(self.levels) - 1)]


def _may_be_similar(
    similarity: SimilarityConfig,
    left_boxes: Boxes,
    right_boxes: Boxes,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    max_overlap = np.minimum(
        left_boxes.largest[left_idx], right_boxes.largest[right_idx]
    )
    for start in range(0, len(left_idx), PAIRS_PER_STEP):
        chunk = slice(start, start + PAIRS_PER_STEP)
        minima = np.minimum(
            left_boxes.upper[left_idx[chunk]], right_boxes.upper[right_idx[chunk]]
        )
        np.minimum(
            max_overlap[chunk],
            minima.sum(axis=1, dtype=np.uint32),
            out=max_overlap[chunk],
        )
    return similarity.reached(
        max_overlap, left_boxes.smallest[left_idx], right_boxes.smallest[right_idx]
    )


def find_candidate_pairs(
    left: CountTree, right: CountTree, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs not pruned by the overlap bound. A self-join returns each pair once."""
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2, dtype=np.int32), FAN_OUT)
    left_idx = right_idx = np.zeros(1, np.int32)
    for height in reversed(range(max(len(left.levels), len(right.levels), 2) - 1)):
        left_boxes = left.level(height)
        right_boxes = right.level(height)
        left_idx = (left_idx[:, None] * FAN_OUT + left_child).ravel()
        right_idx = (right_idx[:, None] * FAN_OUT + right_child).ravel()
        is_candidate = (left_idx < len(left_boxes)) & (right_idx < len(right_boxes))
        if left is right:
            is_candidate &= (
                (left_idx <= right_idx) if height else (left_idx < right_idx)
            )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        is_candidate = _may_be_similar(
            similarity, left_boxes, right_boxes, left_idx, right_idx
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left.rows[left_idx], right.rows[right_idx]
