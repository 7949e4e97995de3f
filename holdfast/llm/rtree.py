"""An R-tree over count vectors that generates candidate pairs for a set similarity join (after Zhang et al., 2018).

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The intersection size of
two sets is at most the sum of their element-wise minima. The upper corner of a node's bounding box bounds that sum for
every set in its subtree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from holdfast.llm.arrays import RaggedArray, factorize

FANOUT = 8

# About two tokens per group keeps the bound tight. The number of groups is clamped to this range.
_MIN_GROUPS, _MAX_GROUPS = 16, 4096

_MAX_CELLS_PER_BATCH = 1 << 20


class CountRTree:
    """A packed R-tree: the children of node i are nodes FANOUT * i to FANOUT * (i + 1) - 1 of the level below."""

    def __init__(self, points: np.ndarray, height: int) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self.order = _sort_tile_pack(
            np.column_stack([sizes, points]), np.arange(len(points)), FANOUT**height
        )
        # Each level stores its nodes' upper corners, minimum set sizes and maximum set sizes.
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        for _ in range(height):
            node_starts = np.arange(0, len(self.levels[-1][0]), FANOUT)
            reductions = zip(
                (np.maximum, np.minimum, np.maximum), self.levels[-1], strict=True
            )
            self.levels.append(
                tuple(
                    ufunc.reduceat(values, node_starts) for ufunc, values in reductions
                )
            )

    def join(self, other: CountRTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse two trees of equal height together and return the point pairs that may reach `percent` similarity."""
        left_idx = right_idx = np.zeros(1, np.intp)
        left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        for left_level, right_level in zip(
            reversed(self.levels), reversed(other.levels), strict=True
        ):
            left_idx = (FANOUT * left_idx[:, None] + left_child).ravel()
            right_idx = (FANOUT * right_idx[:, None] + right_child).ravel()
            in_bounds = (left_idx < len(left_level[0])) & (
                right_idx < len(right_level[0])
            )
            mask = in_bounds & (left_idx <= right_idx) if other is self else in_bounds
            left_idx, right_idx = _prune_node_pairs(
                left_level, right_level, left_idx[mask], right_idx[mask], percent
            )
        not_self_pair = (left_idx != right_idx) | (other is not self)
        return (
            self.order[left_idx[not_self_pair]],
            other.order[right_idx[not_self_pair]],
        )


def find_candidate_pairs(
    sets: RaggedArray, is_left: np.ndarray | None, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-right pairs whose count vectors allow `percent` similarity. Self-join if `is_left` is None."""
    n_groups = int(np.clip(np.median(sets.sizes) // 2, _MIN_GROUPS, _MAX_GROUPS))
    cells = sets.owners() * n_groups + (sets.values % np.uint64(n_groups)).astype(
        np.intp
    )
    points = np.bincount(cells, minlength=len(sets) * n_groups).reshape(
        len(sets), n_groups
    )
    points = points.astype(np.min_scalar_type(points.max()))
    height = (max(len(sets) - 1, 1).bit_length() - 1) // (FANOUT.bit_length() - 1)
    if is_left is None:
        tree = CountRTree(points, height)
        return tree.join(tree, percent)
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    if not len(left) or not len(right):
        return left[:0], right[:0]
    left_idx, right_idx = CountRTree(points[left], height).join(
        CountRTree(points[right], height), percent
    )
    return left[left_idx], right[right_idx]


def intersection_sizes(
    sets: RaggedArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size, using bitmaps of the tokens that occur in more than one set."""
    _, token_ids = factorize(sets.values)
    is_shared = np.bincount(token_ids) > 1
    bit_idx = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (sets.owners()[is_shared[token_ids]], bit_idx >> 6),
        1 << (bit_idx & 63).astype(np.uint64),
    )
    return _pair_sums(
        bitmaps, bitmaps, left_idx, right_idx, lambda a, b: np.bitwise_count(a & b)
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether the intersection is at least `percent` of the union, using integer arithmetic."""
    return 100 * overlap >= percent * (summed_sizes - overlap)


def _prune_node_pairs(
    left: tuple, right: tuple, left_idx: np.ndarray, right_idx: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop node pairs that cannot contain a similar pair, first by set size and then by the overlap upper bound."""
    (left_corners, left_min_sizes, left_max_sizes), (
        right_corners,
        right_min_sizes,
        right_max_sizes,
    ) = (left, right)
    summed_sizes = left_min_sizes[left_idx] + right_min_sizes[right_idx]
    mask = meets_jaccard_threshold(
        np.minimum(left_max_sizes[left_idx], right_max_sizes[right_idx]),
        summed_sizes,
        percent,
    )
    left_idx = left_idx[mask]
    right_idx = right_idx[mask]
    mask = meets_jaccard_threshold(
        _pair_sums(left_corners, right_corners, left_idx, right_idx, np.minimum),
        summed_sizes[mask],
        percent,
    )
    return left_idx[mask], right_idx[mask]


def _pair_sums(
    left: np.ndarray,
    right: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    combine: Callable,
) -> np.ndarray:
    sums = np.empty(len(left_idx), np.int64)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = combine(
            left.take(left_idx[batch], axis=0), right.take(right_idx[batch], axis=0)
        ).sum(axis=1)
    return sums


def _sort_tile_pack(
    points: np.ndarray, indices: np.ndarray, node_size: int
) -> np.ndarray:
    """Return the sort-tile order: sort on the highest-variance axis, split into nodes of `node_size`, and recurse."""
    if node_size == 1:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    nodes = (
        indices[start : start + node_size]
        for start in range(0, len(indices), node_size)
    )
    return np.concatenate(
        [_sort_tile_pack(points, node, node_size // FANOUT) for node in nodes]
    )
