"""Exact inner-product search over one shard of vectors using an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors, each assigned to the nearest centroid in its own codebook. The centroid pair
identifies the vector's cell. A subvector lies within its centroid's radius, so its score differs from the centroid's
by at most the query norm times that radius. The multi-sequence algorithm probes cells in descending order of the sum
of the two upper bounds. A search finds the top-k rows within each score window and stops once no remaining cell can
change the results.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from yieldframe.llm.batches import offsets, concat_ranges

# Exclusive bounds on all scores.
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
# Batch sizes for queries and for the rows they are scored against, regardless of cell size.
QUERIES_AT_ONCE, ROWS_AT_ONCE = 512, 1024
LLOYD_STEPS = 12
# Relative tolerance used to widen score bounds, well above their rounding error.
_SLACK = 1e-9

Codebooks = Sequence[np.ndarray]


class LabelledVectors(NamedTuple):
    """Integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class ScoreWindows:
    """Inclusive score ranges and the top ``size`` rows in each. Query ``i`` has ``counts[i]`` consecutive windows."""

    def __init__(
        self, counts: np.ndarray, lows: np.ndarray, highs: np.ndarray, size: int
    ) -> None:
        self.counts = counts
        self.starts = offsets(counts)[:-1]
        self.lows = lows
        self.highs = highs
        self.scores = np.full((len(lows), size), LOWEST)
        self.ids = np.zeros((len(lows), size), np.int64)

    def of(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given queries' window indices and, for each window, its query's position in ``query_idx``."""
        counts = self.counts[query_idx]
        return concat_ranges(self.starts[query_idx], counts), np.arange(
            len(query_idx)
        ).repeat(counts)

    def floors(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's minimum qualifying score. A tie with its last row can still win on a lower id."""
        return np.maximum(self.lows[windows], self.scores[windows, -1])

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into each window's top-k. ``ids`` must be ascending; ``scores`` has one row per window."""
        in_range = (self.floors(windows)[:, None] <= scores) & (
            scores <= self.highs[windows, None]
        )
        has_match = in_range.any(axis=1)
        windows = windows[has_match]
        candidate_scores = np.where(in_range[has_match], scores[has_match], LOWEST)
        row_idx = np.arange(len(windows))
        k = self.ids.shape[1]
        results = [(self.scores[windows], self.ids[windows])]
        for _ in range(k if len(windows) else 0):
            best_idx = candidate_scores.argmax(axis=1)
            results.append((candidate_scores[row_idx, best_idx], ids[best_idx]))
            candidate_scores[row_idx, best_idx] = LOWEST
        all_scores, all_ids = map(np.column_stack, zip(*results))
        order = np.lexsort((all_ids, -all_scores))[:, :k]
        self.scores[windows], self.ids[windows] = (
            all_scores[row_idx[:, None], order],
            all_ids[row_idx[:, None], order],
        )


def fit_codebooks(sample: np.ndarray, max_centroids: int) -> Codebooks:
    """Fit up to ``max_centroids`` k-means centroids per subspace. ``sample`` must be in random order."""
    codebooks = []
    for subvectors in _split_subvectors(sample):
        centroids = subvectors[
            np.sort(np.unique(subvectors, axis=0, return_index=True)[1])[:max_centroids]
        ]
        for _ in range(LLOYD_STEPS):
            membership = (
                _nearest_centroids(subvectors, centroids)
                == np.arange(len(centroids))[:, None]
            )
            membership = membership[membership.any(axis=1)]
            centroids = membership @ subvectors / membership.sum(axis=1, keepdims=True)
        codebooks.append(centroids)
    return codebooks


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield every pairwise sum of ``first`` and ``second`` in descending order, with its cell index.

    With both inputs sorted, pair ``(i, j)`` can only follow ``(i, j - 1)``, so the heap holds at most one pair for
    each ``i``.
    """
    first_order = np.argsort(-first).tolist()
    second_order = np.argsort(-second).tolist()
    first = first[first_order].tolist()
    second = second[second_order].tolist()
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        negated_sum, i, j = heapq.heappop(heap)
        yield -negated_sum, first_order[i] * len(second_order) + second_order[j]
        if j == 0 and i + 1 < len(first_order):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
        if j + 1 < len(second_order):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))


class MultiIndex:
    """A shard's rows sorted by cell and id, with each centroid's radius over those rows.

    ``scored`` counts the query-row pairs scored across all searches.
    """

    def __init__(self, rows: LabelledVectors, codebooks: Codebooks) -> None:
        self.codebooks = codebooks
        self.radii = []
        self.scored = 0
        cells = 0
        for subvectors, centroids in zip(_split_subvectors(rows.vectors), codebooks):
            codes = _nearest_centroids(subvectors, centroids)
            radii = np.zeros(len(centroids))
            np.maximum.at(
                radii, codes, np.linalg.norm(subvectors - centroids[codes], axis=1)
            )
            self.radii.append(radii)
            cells = cells * len(centroids) + codes
        order = np.lexsort((rows.ids, cells))
        self.rows = LabelledVectors(*(values[order] for values in rows))
        self.bounds = offsets(
            np.bincount(cells, minlength=len(codebooks[0]) * len(codebooks[1]))
        )

    def search(
        self, queries: LabelledVectors, windows: ScoreWindows, same_label: bool
    ) -> None:
        """Fill ``windows`` with same-label rows if ``same_label``, else different-label rows. Skip self-matches."""
        for batch_start in range(0, len(queries.ids), QUERIES_AT_ONCE):
            batch = np.arange(
                batch_start, min(batch_start + QUERIES_AT_ONCE, len(queries.ids))
            )
            for cell, query_idx in self._visits(queries.vectors[batch], batch, windows):
                for start in range(
                    self.bounds[cell], self.bounds[cell + 1], ROWS_AT_ONCE
                ):
                    chunk = slice(
                        start, min(start + ROWS_AT_ONCE, self.bounds[cell + 1])
                    )
                    self._score(
                        LabelledVectors(*(values[chunk] for values in self.rows)),
                        queries,
                        query_idx,
                        windows,
                        same_label,
                    )

    def _visits(
        self, vectors: np.ndarray, batch: np.ndarray, windows: ScoreWindows
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield cells with the queries that must probe them, refreshing the score thresholds after each round.

        Each round pops twice as many cells from every query's heap as the previous one, and queries probing the same
        cell share one matrix multiplication. A cell is pruned if its lower bound is above all of a query's windows.
        """
        (first_low, first_high), (second_low, second_high) = self._half_bounds(vectors)
        cell_iters = dict(enumerate(map(multi_sequence, first_high, second_high)))
        (window_idx, query_positions), num_probes = windows.of(batch), 1
        max_scores = np.full(len(batch), LOWEST)
        np.maximum.at(max_scores, query_positions, windows.highs[window_idx])
        while cell_iters:
            min_scores = np.full(len(batch), HIGHEST)
            queries_by_cell = defaultdict(list)
            np.minimum.at(min_scores, query_positions, windows.floors(window_idx))
            for query, min_score in zip(
                list(cell_iters), min_scores[list(cell_iters)].tolist()
            ):
                cells = [
                    cell
                    for bound, cell in islice(cell_iters[query], num_probes)
                    if bound >= min_score
                ]
                for cell in cells:
                    queries_by_cell[cell].append(query)
                if len(cells) < num_probes:
                    del cell_iters[query]
            for cell, queries in queries_by_cell.items():
                first_code, second_code = divmod(cell, len(self.codebooks[1]))
                should_probe = (
                    first_low[queries, first_code] + second_low[queries, second_code]
                    <= max_scores[queries]
                )
                if should_probe.any():
                    yield cell, batch[queries][should_probe]
            num_probes *= 2

    def _half_bounds(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on row scores for each subspace, indexed by query and assigned centroid."""
        for subvectors, centroids, radii in zip(
            _split_subvectors(vectors), self.codebooks, self.radii
        ):
            margin = np.outer(
                np.linalg.norm(subvectors, axis=1),
                radii + _SLACK * (radii + np.linalg.norm(centroids, axis=1)),
            )
            yield subvectors @ centroids.T - margin, subvectors @ centroids.T + margin

    def _score(
        self,
        rows: LabelledVectors,
        queries: LabelledVectors,
        query_idx: np.ndarray,
        windows: ScoreWindows,
        same_label: bool,
    ) -> None:
        scores = _inner_products(queries.vectors[query_idx], rows.vectors)
        is_eligible = (queries.labels[query_idx, None] == rows.labels) == same_label
        is_eligible &= queries.ids[query_idx, None] != rows.ids
        window_idx, query_positions = windows.of(query_idx)
        windows.offer(
            window_idx, np.where(is_eligible, scores, LOWEST)[query_positions], rows.ids
        )
        self.scored += scores.size


def _split_subvectors(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        subvectors.astype(float) for subvectors in np.array_split(vectors, 2, axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 arithmetic when no sum can exceed 53 bits."""
    if int(np.abs(queries).max()) * int(np.abs(rows).max()) * rows.shape[1] < 2**53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries.astype(np.int64) @ rows.T.astype(np.int64)
