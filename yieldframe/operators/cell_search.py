"""Task-local k-nearest-neighbour search, matching missing-value queries against the donors in one cell."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from yieldframe.domain import ROW_ID
from yieldframe.functions.arrays import as_matrix
from yieldframe.operators.split_tree import GROUP_AXIS, SplitTree, non_null_mask

CANDIDATE_SCHEMA = (
    f"{ROW_ID} long, wanted int, distance double, donor long, value double"
)

_LEAF_ROWS = 32
_BATCH, _VISITS_AT_ONCE = 2_000, 500
_MIN_QUERIES_PER_TREE = 64
_TIE_COUNT_THRESHOLD = 256


class _NeighbourQueries(NamedTuple):
    """One query per missing value: its point, the axis to impute, and a radius that shrinks as donors are found."""

    points: np.ndarray
    wanted: np.ndarray
    radius: np.ndarray


class _Matches(NamedTuple):
    gap: np.ndarray = np.empty(0, dtype=np.int64)
    donor: np.ndarray = np.empty(0, dtype=np.int64)
    distance: np.ndarray = np.empty(0)


def search_cell(
    query_rows: pa.Table, donor_rows: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest donors within its search radius, as ``CANDIDATE_SCHEMA`` rows."""
    donor_rows = donor_rows.sort_by(ROW_ID)
    groups = pc.unique(donor_rows["group"])

    def to_points(rows: pa.Table) -> np.ndarray:
        points = as_matrix(rows["point"], width)
        points[:, GROUP_AXIS] = (
            pc.index_in(rows["group"], groups).fill_null(-1).to_numpy()
        )
        return points

    donors = to_points(donor_rows)
    queries = _NeighbourQueries(
        to_points(query_rows),
        query_rows["wanted"].to_numpy(),
        query_rows["radius"].to_numpy().copy(),
    )
    query_idx, donor_idx, distance = _best(_all_matches(queries, donors, k), k)
    return pa.table(
        {
            ROW_ID: query_rows[ROW_ID].take(query_idx),
            "wanted": queries.wanted[query_idx],
            "distance": distance,
            "donor": donor_rows[ROW_ID].take(donor_idx),
            "value": donors[donor_idx, queries.wanted[query_idx]],
        }
    )


def search_radii(
    query_rows: pa.Table, donor_rows: pa.Table, width: int, k: int
) -> np.ndarray:
    """Return each query's distance to its ``k``-th nearest donor, or infinity if it has fewer than ``k`` donors."""
    count = len(query_rows)
    indexed = query_rows.drop_columns(ROW_ID).append_column(ROW_ID, [np.arange(count)])
    candidates = search_cell(
        indexed.append_column("radius", [np.full(count, np.inf)]), donor_rows, width, k
    )
    query_idx = candidates[ROW_ID].to_numpy()
    max_distance = np.zeros(count)
    np.maximum.at(max_distance, query_idx, candidates["distance"].to_numpy())
    return np.where(np.bincount(query_idx, minlength=count) == k, max_distance, np.inf)


def _all_matches(
    queries: _NeighbourQueries, donors: np.ndarray, k: int
) -> Iterator[_Matches]:
    """Yield matches for all queries, pruning the donors first for sparse queries that have many distance ties."""
    patterns = non_null_mask(queries.points)
    needs_full_search = np.ones(len(patterns), bool)
    for pattern, count in zip(
        *np.unique(
            patterns[patterns & _high_cardinality_axes(donors) == 0], return_counts=True
        )
    ):
        if (
            count >= _MIN_QUERIES_PER_TREE
            and (donor_idx := _prune_tied_donors(donors, pattern, k)) is not None
        ):
            needs_full_search &= patterns != pattern
            for matches in _tree_matches(
                queries, np.flatnonzero(patterns == pattern), donors[donor_idx], k
            ):
                yield matches._replace(donor=donor_idx[matches.donor])
    yield from _tree_matches(queries, np.flatnonzero(needs_full_search), donors, k)


def _high_cardinality_axes(donors: np.ndarray) -> int:
    """Return a bitmask of axes with no frequent values and few nulls. Queries with a value on one have few ties."""
    sorted_values = np.sort(np.nan_to_num(donors.T, nan=np.inf), axis=1)
    tied = (
        sorted_values[:, _TIE_COUNT_THRESHOLD - 1 :]
        == sorted_values[:, : 1 - _TIE_COUNT_THRESHOLD]
    ).any(axis=1)
    return int((1 << np.flatnonzero(~tied)).sum())


def _prune_tied_donors(donors: np.ndarray, pattern: int, k: int) -> np.ndarray | None:
    """Return candidate donor indices for queries with the non-null bitmask ``pattern``, or None if few donors tie.

    Donors with equal values on those axes are equidistant from every such query, so only the first ``k`` with a
    value on each remaining axis can be selected.
    """
    key_axes = pattern >> np.arange(donors.shape[1]) & 1 == 1
    keys = np.nan_to_num(donors[:, key_axes], nan=np.inf).view(np.uint64)
    order = np.argsort(
        (keys ^ keys >> 29) @ np.cumprod(np.full(keys.shape[1], 1_000_003, np.uint64)),
        kind="stable",
    )
    starts = np.flatnonzero(
        np.concatenate([[True], (np.diff(keys[order], axis=0) != 0).any(axis=1)])
    )
    sizes = np.diff(starts, append=len(order))
    if sizes.max() < _TIE_COUNT_THRESHOLD:
        return None
    has_value = ~np.isnan(donors[order][:, ~key_axes])
    prior_counts = np.cumsum(has_value, axis=0) - has_value
    return np.sort(
        order[
            (
                has_value
                & (prior_counts - np.repeat(prior_counts[starts], sizes, axis=0) < k)
            ).any(axis=1)
        ]
    )


def _tree_matches(
    queries: _NeighbourQueries, query_idx: np.ndarray, donors: np.ndarray, k: int
) -> Iterator[_Matches]:
    """Search a shared tree, building a dedicated one when enough queries are missing the same split axes."""
    if not len(query_idx) or not len(donors):
        return
    unused_axes = ~int(np.bitwise_or.reduce(non_null_mask(queries.points[query_idx])))
    shared_tree = SplitTree(donors, _LEAF_ROWS, unused_axes)
    missing_axes = shared_tree.blind_spots(queries.points[query_idx])
    axis_masks, mask_idx, counts = np.unique(
        missing_axes, return_inverse=True, return_counts=True
    )
    ignored_axes = np.where(counts >= _MIN_QUERIES_PER_TREE, axis_masks, 0)[mask_idx]
    for axes in np.unique(ignored_axes):
        leaves = _Leaves(
            SplitTree(donors, _LEAF_ROWS, axes | unused_axes) if axes else shared_tree,
            donors,
        )
        for batch in _batches(query_idx[ignored_axes == axes]):
            yield from leaves.scan(queries, batch, None, k)
            yield from leaves.scan(queries, batch, queries.radius[batch], k)


class _Leaves:
    """Donors stored contiguously by leaf, so distance calculations can be vectorised across leaf visits."""

    def __init__(self, tree: SplitTree, donors: np.ndarray):
        leaf_ids = tree.locate(donors)
        donor_masks = non_null_mask(donors)
        tree.record_offers(leaf_ids, donor_masks)
        self.tree = tree
        self.order = np.argsort(leaf_ids, kind="stable")
        self.starts = np.searchsorted(
            leaf_ids[self.order], np.arange(len(tree.axis) + 1)
        )
        padded = np.pad(self.order, (0, _LEAF_ROWS))
        self.values = sliding_window_view(donors[padded].T.copy(), _LEAF_ROWS, axis=1)
        self.offered = sliding_window_view(donor_masks[padded], _LEAF_ROWS)

    def scan(
        self,
        queries: _NeighbourQueries,
        batch: np.ndarray,
        radius: np.ndarray | None,
        k: int,
    ) -> Iterator[_Matches]:
        """Compare a batch of queries with the donors in the leaves returned by ``SplitTree.visits``."""
        rows, leaves = self.tree.visits(
            queries.points[batch], queries.wanted[batch], radius
        )
        pending = np.column_stack(
            [batch[rows], self.starts[leaves], self.starts[leaves + 1]]
        )
        while len(pending):
            for visits in _batches(pending, _VISITS_AT_ONCE):
                yield self._compare(queries, *visits.T, k)
            pending[:, 1] += _LEAF_ROWS
            pending = pending[pending[:, 1] < pending[:, 2]]

    def _compare(
        self,
        queries: _NeighbourQueries,
        query_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        k: int,
    ) -> _Matches:
        points, num_measures = queries.points[query_idx], len(self.values) - 1
        sq_dist = np.zeros((len(query_idx), _LEAF_ROWS))
        for axis in range(1, num_measures + 1):
            diff = self.values[axis, start]
            diff -= points[:, axis, None]
            sq_dist += np.fmax(np.square(diff, out=diff), 0, out=diff)
        # Scaling for missing axes can only increase a distance, so most visits can be pruned here.
        in_range = np.flatnonzero(
            np.sqrt(sq_dist.min(axis=1)) <= queries.radius[query_idx]
        )
        query_idx, start, end, points, sq_dist = (
            arr[in_range] for arr in (query_idx, start, end, points, sq_dist)
        )
        donor_masks = self.offered[start]
        num_shared = np.bitwise_count(donor_masks & non_null_mask(points)[:, None]) - 1
        eligible = (
            (np.arange(_LEAF_ROWS) < (end - start)[:, None])
            & (self.values[GROUP_AXIS, start] == points[:, GROUP_AXIS, None])
            & (donor_masks & 1 << queries.wanted[query_idx, None] > 0)
            & (num_shared > 0)
        )
        distance = np.where(
            eligible,
            np.sqrt(num_measures / np.maximum(num_shared, 1) * sq_dist),
            np.inf,
        )
        if k <= _LEAF_ROWS:
            np.minimum.at(
                queries.radius, query_idx, np.sort(distance, axis=1)[:, k - 1]
            )
        visit, slot = np.nonzero(
            eligible & (distance <= queries.radius[query_idx, None])
        )
        return _Matches(
            query_idx[visit], self.order[start[visit] + slot], distance[visit, slot]
        )


def _batches(rows: np.ndarray, size: int = _BATCH) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // size + 1)


def _best(matches: Iterable[_Matches], k: int) -> _Matches:
    """Return the ``k`` nearest matches per query, pruning incrementally so memory scales with the query count."""
    buffer, num_added = [_Matches()], 0
    for batch in matches:
        buffer.append(batch)
        num_added += len(batch.gap)
        if num_added > max(len(buffer[0].gap), _BATCH * _LEAF_ROWS):
            buffer, num_added = [_nearest(buffer, k)], 0
    return _nearest(buffer, k)


def _nearest(matches: list[_Matches], k: int) -> _Matches:
    """Merge matches and keep the ``k`` nearest per query, breaking ties by lowest donor index."""
    query_idx, donor_idx, distance = map(np.concatenate, zip(*matches))
    order = np.lexsort((donor_idx, distance, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return _Matches(query_idx[top_k], donor_idx[top_k], distance[top_k])
