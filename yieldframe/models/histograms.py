"""Executor-side histogram aggregation for shallow tree training.

A block is a tuple of bins (features x rows), targets (models x rows) and per-row sampling keys (``lots``).
A target is NaN if the row is not in that model's training set. Histograms are complex arrays, with the target sum in
the real part and the row count in the imaginary part, so that one addition updates both.
"""

import gc
import math
from collections.abc import Iterator, Sequence

import numpy as np

from yieldframe.models.splits import quantize
from yieldframe.models.trees import LEAF

RowArrays = tuple[np.ndarray, np.ndarray, np.ndarray]

# Up to this depth, evaluating every split on all rows is faster than looking up each row's node.
_TESTED_LEVELS = 5
# Maximum cells per level in a feature group's joint histograms, chosen so that they stay in the CPU cache.
_JOINT_CELLS = 16_384


def freeze_gc() -> None:
    """Freeze live objects so a reused worker's GC does not rescan imported modules after every short task."""
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def drawn(lots: np.ndarray, salt: int, share: float) -> np.ndarray:
    """Return a mask that samples a ``share`` of rows, using the MurmurHash3 mix of each salted 32-bit sampling key."""
    hashes = lots + np.uint32(salt)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes = (hashes ^ hashes >> shift) * np.uint32(multiplier)
    return hashes < round(share * 2**32)


def find_leaf_indices(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in a tree whose nodes are stored in level order."""
    num_rows = bins.shape[1]
    is_split = nodes["feature"] != LEAF
    max_bin = np.iinfo(bins.dtype).max
    top_nodes = nodes[["left", "feature", "bin"]][
        : np.searchsorted(nodes["depth"], _TESTED_LEVELS)
    ].tolist()
    node_ids = np.broadcast_to(_tested(top_nodes, 0, bins), num_rows).astype(np.intp)
    if nodes["depth"][-1] <= _TESTED_LEVELS:
        return node_ids
    offsets = np.intp(num_rows) * (nodes["feature"] * is_split)
    left = np.where(is_split, nodes["left"], np.arange(len(nodes)))
    split_bins = (
        np.where(is_split, nodes["bin"].astype(int), max_bin)
        .clip(max=max_bin)
        .astype(bins.dtype)
    )
    rows = np.arange(num_rows)
    for _ in range(_TESTED_LEVELS, nodes["depth"][-1]):
        flat_indices = offsets.take(node_ids)
        flat_indices += rows
        goes_right = bins.take(flat_indices) > split_bins.take(node_ids)
        node_ids = left.take(node_ids)
        node_ids += goes_right.view(np.uint8)
    return node_ids


def _tested(
    top_nodes: Sequence[tuple[int, int, int]], node: int, bins: np.ndarray
) -> np.ndarray | int:
    """Traverse ``top_nodes`` from ``node`` and return the index of the node that each row reaches."""
    if node >= len(top_nodes) or top_nodes[node][1] == LEAF:
        return node
    left, feature, split_bin = top_nodes[node]
    left_ids = _tested(top_nodes, left, bins)
    right_ids = _tested(top_nodes, left + 1, bins)
    node_ids = (bins[feature] > split_bin).view(np.uint8)
    if not isinstance(left_ids, int) or not isinstance(right_ids, int):
        node_ids *= right_ids - left_ids
    node_ids += left_ids
    return node_ids


class _HistogramBuilder:
    """Accumulates per-leaf histograms. Features are grouped into joint bins so one addition updates a whole group."""

    def __init__(self, widths: Sequence[int], features: Sequence[int], num_leaves: int):
        self._widths = widths
        self._features = features
        self._groups = []
        for feature in sorted(features, key=widths.__getitem__, reverse=True):
            candidates = (
                group
                for group in self._groups
                if num_leaves * self._size([*group, feature]) <= _JOINT_CELLS
            )
            if group := next(candidates, None):
                group.append(feature)
            else:
                self._groups.append([feature])
        self._sizes = [self._size(group) for group in self._groups]
        self._totals = np.zeros((num_leaves, sum(self._sizes)), complex)

    def add(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        leaf_slots: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Add the ``values`` of a block's selected ``rows`` to the histograms of their leaves."""
        offsets = leaf_slots * self._totals.shape[1]
        cells = self._totals.ravel()
        is_dense = 4 * len(rows) > bins.shape[1]
        for group, size in zip(self._groups, self._sizes):
            joint_bins, *other_bins = (
                bins[feature] if is_dense else bins[feature].take(rows)
                for feature in group
            )
            for feature, feature_bins in zip(group[1:], other_bins):
                joint_bins = joint_bins.astype(np.uint16, copy=False) * np.uint16(
                    self._widths[feature]
                )
                joint_bins += feature_bins
            np.add.at(
                cells,
                offsets + (joint_bins.take(rows) if is_dense else joint_bins),
                values,
            )
            cells = cells[size:]

    def histograms(self) -> np.ndarray:
        """Return the concatenated per-feature histograms, one row per leaf."""
        marginals = {}
        for group, joint in zip(
            self._groups, np.split(self._totals, np.cumsum(self._sizes)[:-1], axis=1)
        ):
            for feature in group:
                joint = joint.reshape(len(joint), self._widths[feature], -1)
                marginals[feature], joint = joint.sum(axis=2), joint.sum(axis=1)
        return np.hstack([marginals[feature] for feature in self._features])

    def _size(self, group: Sequence[int]) -> int:
        return math.prod(self._widths[feature] for feature in group)


def count(
    widths: Sequence[int],
    row_share: float,
    trees: Sequence[tuple],
    blocks: Iterator[RowArrays],
) -> Iterator[list[np.ndarray]]:
    """Aggregate a partition into concatenated feature histograms: one array per tree, one row per requested leaf.

    Each entry in ``trees`` is a tuple of (nodes, requested leaves, features, model index, row sampling salt).
    """
    freeze_gc()
    builders = [
        _HistogramBuilder(widths, features, len(leaf_ids))
        for _, leaf_ids, features, *_ in trees
    ]
    for bins, targets, sampling_keys in blocks:
        for builder, (nodes, leaf_ids, _, model, salt) in zip(builders, trees):
            slot_by_node = np.full(len(nodes), -1)
            slot_by_node[leaf_ids] = np.arange(len(leaf_ids))
            leaf_slots = slot_by_node.take(find_leaf_indices(nodes, bins))
            rows = np.flatnonzero((leaf_slots >= 0) & ~np.isnan(targets[model]))
            rows = rows.compress(drawn(sampling_keys.take(rows), salt, row_share))
            builder.add(
                bins, rows, leaf_slots.take(rows), targets[model].take(rows) + 1j
            )
    yield [builder.histograms() for builder in builders]


def corrected(
    trees: Sequence[np.ndarray], weight: float, step: float, block: RowArrays
) -> RowArrays:
    """Update a block's residuals by subtracting each tree's weighted prediction from its model's targets."""
    bins, targets, sampling_keys = block
    predictions = [
        quantize(weight * nodes["value"], step).take(find_leaf_indices(nodes, bins))
        for nodes in trees
    ]
    return bins, targets - predictions, sampling_keys
