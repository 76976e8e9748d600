"""A k-d tree that partitions rows for nearest-neighbour search, both across tasks and within a task.

Points are rows of a matrix with NaN for missing values. Axis 0 holds a group code: points in different
groups are never neighbours. Every split has three children: values <= the threshold, > the threshold
and missing on a feature axis; codes <, > and == the threshold on the group axis.
Sets of axes are represented as bitmasks.
"""

from typing import NamedTuple

import numpy as np

GROUP_AXIS = 0
LEAF = -1

_LOWER, _UPPER, _THIRD = _BRANCHES = np.arange(3)
_MAIN_AXIS_SHARE = 0.15


def non_null_mask(points: np.ndarray) -> np.ndarray:
    """Return a bitmask of the non-NaN axes of each point."""
    return _to_bitmask(~np.isnan(points))


class SplitTree:
    """A k-d tree that splits on the widest axis not in ``ignored_axes`` until leaves reach ``leaf_size`` points.

    Parallel arrays store each node's split, first child and bounds along the split axis.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, ignored_axes: int = 0):
        axes = np.arange(points.shape[1])
        usable_axes = (ignored_axes >> axes & 1 == 0) & (axes != GROUP_AXIS)
        root_box = np.tile([-np.inf, np.inf], (1, len(axes), 1))
        level = _Level(points, np.array([len(points)]), root_box, np.array([False]))
        records, node_count = [], 0
        while len(level.sizes):
            axis, threshold = level.choose_splits(leaf_size, usable_axes)
            node_count += len(axis)
            low, high = level.boxes[np.arange(len(axis)), axis].T
            records.append(
                (
                    axis,
                    threshold,
                    node_count + _first_child_offsets(axis),
                    low,
                    high,
                    level.sizes,
                )
            )
            level = level.children(axis, threshold)
        self.axis, self.threshold, self.first_child, self.low, self.high, sizes = map(
            np.concatenate, zip(*records)
        )

        rows_split_by_axis = np.array([sizes[self.axis == axis].sum() for axis in axes])
        self.main_axes = int(
            _to_bitmask(
                rows_split_by_axis > _MAIN_AXIS_SHARE * rows_split_by_axis.sum()
            )
        )
        self.offers = np.full(node_count, _to_bitmask(axes >= 0))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), dtype=np.int64)
        while (rows := np.flatnonzero(self.axis[node] != LEAF)).size:
            parent = node[rows]
            node[rows] = self.first_child[parent] + _choose_branch(
                self.axis[parent],
                self.threshold[parent],
                points[rows, self.axis[parent]],
            )
        return node

    def record_offers(self, leaves: np.ndarray, axis_masks: np.ndarray) -> None:
        """Record which axes have values in each subtree, so that ``visits`` can prune those without the target axis."""
        self.offers = np.zeros(len(self.axis), dtype=np.int64)
        np.bitwise_or.at(self.offers, leaves, axis_masks)
        for node in np.flatnonzero(self.axis != LEAF)[::-1]:
            self.offers[node] = np.bitwise_or.reduce(
                self.offers[self.first_child[node] + _BRANCHES]
            )

    def blind_spots(self, points: np.ndarray) -> np.ndarray:
        """Return a bitmask of the main split axes each point is missing. The search cannot be pruned along these."""
        return ~non_null_mask(points) & self.main_axes

    def visits(
        self, points: np.ndarray, target_axis: np.ndarray, radius: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the (point, leaf) pairs to search for neighbours with a value on the point's ``target_axis``.

        Without a radius, return the leaves that may contain a point at distance 0. With a radius, return
        all other leaves that may contain a point within it.
        """
        non_null_fraction = (~np.isnan(points[:, 1:])).mean(axis=1)
        max_sq_dist = (
            np.zeros(len(points))
            if radius is None
            else radius**2 * non_null_fraction * (1 + 1e-9)
        )

        # ``min_sq_dist`` is a lower bound on the squared distance from a query point to any point in a node.
        row, node, min_sq_dist = (
            np.arange(len(points)),
            np.zeros(len(points), dtype=np.int64),
            np.zeros(len(points)),
        )
        matched_rows = [row[:0]]
        matched_leaves = [node[:0]]
        while row.size:
            is_candidate = (min_sq_dist <= max_sq_dist[row]) & (
                self.offers[node] >> target_axis[row] & 1 == 1
            )
            is_leaf = self.axis[node] == LEAF
            is_match = is_candidate & is_leaf & ((radius is None) | (min_sq_dist > 0))
            matched_rows.append(row[is_match])
            matched_leaves.append(node[is_match])

            row, node, min_sq_dist = (
                values[is_candidate & ~is_leaf] for values in (row, node, min_sq_dist)
            )
            min_sq_dist = (
                min_sq_dist + self._extra_cost(node, points[row, self.axis[node]])
            ).ravel()
            row, node = (
                np.tile(row, len(_BRANCHES)),
                (self.first_child[node] + _BRANCHES[:, None]).ravel(),
            )
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)

    def _extra_cost(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return the increase in minimum squared distance when descending to each child; NaN for a different group."""
        axis = self.axis[node]
        threshold = self.threshold[node]
        node_dist = np.fmax(np.fmax(self.low[node] - value, value - self.high[node]), 0)
        child_dists = np.stack(
            [
                np.fmax(node_dist, value - threshold),
                np.fmax(node_dist, threshold - value),
                node_dist,
            ]
        )
        group_cost = np.where(
            _BRANCHES[:, None] == _choose_branch(axis, threshold, value), 0, np.nan
        )
        return np.where(axis == GROUP_AXIS, group_cost, child_dists**2 - node_dist**2)


class _Level(NamedTuple):
    """The nodes at one depth during tree construction. ``points`` stores each node's points contiguously."""

    points: np.ndarray
    sizes: np.ndarray
    boxes: np.ndarray
    one_group: np.ndarray

    def choose_splits(
        self, leaf_size: int, usable_axes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Choose each node's split axis (or ``LEAF``) and a threshold near the median. Groups are separated first."""
        oversized = self.sizes > leaf_size
        points = self.points[np.repeat(oversized, self.sizes)]
        sizes = self.sizes[oversized]
        one_group = self.one_group[oversized]
        starts = np.cumsum(sizes) - sizes
        node_ids = _segment_ids(sizes)

        max_values = np.fmax.reduceat(points, starts)
        width = (
            np.nan_to_num(max_values - np.fmin.reduceat(points, starts)) * usable_axes
        )
        split_axis = np.where(one_group, width.argmax(axis=1), GROUP_AXIS)
        value = points[np.arange(len(points)), split_axis[node_ids]]
        median_rank = (np.add.reduceat(~np.isnan(value), starts) - 1) // 2
        last_rank_below_max = (
            np.add.reduceat(value < max_values[node_ids, split_axis[node_ids]], starts)
            - 1
        )
        rank = np.where(
            one_group, np.minimum(median_rank, last_rank_below_max), median_rank
        )

        axis = np.full(len(oversized), LEAF)
        threshold = np.zeros(len(oversized))
        axis[oversized] = np.where(one_group & ~width.any(axis=1), LEAF, split_axis)
        value = np.where(np.isnan(value), np.inf, value)
        value_order = np.argsort(value)
        node_order = np.argsort(
            node_ids[value_order].astype(np.min_scalar_type(len(sizes))), kind="stable"
        )
        threshold[oversized] = value[value_order[node_order[starts + rank]]]
        return axis, threshold

    def children(self, axis: np.ndarray, threshold: np.ndarray) -> "_Level":
        """Apply the given splits and return the next level."""
        is_split = axis != LEAF
        rows = np.flatnonzero(np.repeat(is_split, self.sizes))
        node_ids = _segment_ids(self.sizes)[rows]
        child = _first_child_offsets(axis)[node_ids] + _choose_branch(
            axis[node_ids], threshold[node_ids], self.points[rows, axis[node_ids]]
        )

        parent = np.repeat(np.flatnonzero(is_split), len(_BRANCHES))
        branch = np.tile(_BRANCHES, is_split.sum())
        boxes = self.boxes[parent]
        for branch_mask, bound_index in ((branch == _LOWER, 1), (branch == _UPPER, 0)):
            boxes[branch_mask, axis[parent[branch_mask]], bound_index] = threshold[
                parent[branch_mask]
            ]
        points = self.points[rows[np.argsort(child, kind="stable")]]
        sizes = np.bincount(child, minlength=len(parent))
        return _Level(points, sizes, boxes, self.one_group[parent] | (branch == _THIRD))


def _choose_branch(
    axis: np.ndarray, threshold: np.ndarray, value: np.ndarray
) -> np.ndarray:
    is_third_branch = np.where(axis == GROUP_AXIS, value == threshold, np.isnan(value))
    return np.where(is_third_branch, _THIRD, value > threshold)


def _first_child_offsets(axis: np.ndarray) -> np.ndarray:
    return len(_BRANCHES) * (np.cumsum(axis != LEAF) - 1)


def _segment_ids(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _to_bitmask(flags: np.ndarray) -> np.ndarray:
    return flags @ (1 << np.arange(flags.shape[-1]))
