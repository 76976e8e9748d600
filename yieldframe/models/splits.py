"""Find the splits that minimize squared error, using histograms or the rows of a subtree.

``bins`` always has shape (n_features, n_rows).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from yieldframe.functions.numeric import FLOAT_TOLERANCE
from yieldframe.models.trees import LEAF

# Rows at or below a node's split bin go to the child at index `left`; the rest go to `left + 1`.
NODE = np.dtype(
    [
        ("tree", "i4"),
        ("left", "i4"),
        ("feature", "i4"),
        ("bin", "i2"),
        ("depth", "i2"),
        ("value", "f8"),
        ("cover", int),
    ]
)

# A split score is the gain with the inverted feature and bin indices packed into its low bits. The maximum score
# therefore identifies the best split, and ties within rounding error go to the lowest feature and bin.
_BIN_BITS, _NAME_MASK = 10, (1 << 24) - 1
# Above this row count, splitting a node from an all-feature histogram is cheaper than scanning its rows.
_COUNTED_ROWS = 24
# Up to this row count, any subset of a node's rows fits in a one-byte bitmask.
_LISTED_ROWS = 8
# Histogram cells per chunk, sized so that the working arrays fit in the CPU cache.
_CELLS_AT_ONCE = 16_000


def exact_quantization_step(magnitude: float) -> float:
    """Return the smallest power-of-two step that keeps sums exact, with headroom, up to a total ``magnitude``."""
    return 2.0 ** (math.frexp(magnitude)[1] - 50)


def quantize(values: np.ndarray, step: float) -> np.ndarray:
    """Round to the nearest multiple of ``step``, so that sums are exact regardless of summation order."""
    return np.rint(values / step) * step


def make_leaf_nodes(count: int, **fields: ArrayLike) -> np.ndarray:
    """Create ``count`` leaf nodes with the given field values."""
    nodes = np.zeros(count, NODE)
    for name, values in {"feature": LEAF, **fields}.items():
        nodes[name] = values
    return nodes


class _CumulativeHistograms:
    """Per-level cumulative histograms for a subtree's large nodes, limited to the bin range of its rows.

    Uses histogram subtraction: the larger sibling is computed as the parent minus the smaller one. Sums are exact.
    """

    def __init__(self, bins: np.ndarray, targets: np.ndarray):
        min_bins = bins.min(axis=1)
        centred = targets - targets.mean()
        widths = (bins.max(axis=1) - min_bins).astype(int) + 1
        self._bins = bins - min_bins[:, None]
        self._starts = np.cumsum(widths) - widths
        self._values = (
            quantize(centred, exact_quantization_step(np.abs(centred).sum())) + 1j
        )
        self.features = np.repeat(np.arange(len(bins)), widths)
        self.highest = (
            np.arange(widths.sum()) - (self._starts - min_bins)[self.features]
        )
        self._running = self._lines = None

    def of(
        self, wanted: np.ndarray, sizes: np.ndarray, rows: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Advance one level and return the ``wanted`` node ids, in any order, with their cumulative histograms."""
        if self._running is None:
            node_ids = np.zeros(1, int)
            self._running = self.count(rows, node, 1)
        else:
            pairs = np.flatnonzero(wanted[::2] | wanted[1::2])
            smaller = 2 * pairs + (sizes[1::2] < sizes[::2])[pairs]
            slots = np.full(len(sizes), -1)
            slots[smaller] = np.arange(len(smaller))
            idx = np.flatnonzero((slot := slots.take(node)) >= 0)
            hists = self.count(rows.take(idx), slot.take(idx), len(pairs))
            needed = np.flatnonzero(wanted[smaller])
            node_ids = np.concatenate([smaller ^ 1, smaller[needed]])
            self._running = self._running.take(
                self._lines[np.concatenate([pairs, pairs[needed]])], axis=0
            )
            self._running[: len(pairs)] -= hists
            self._running[len(pairs) :] = hists[needed]
        self._lines = np.zeros(len(sizes), int)
        self._lines[node_ids] = np.arange(len(node_ids))
        return node_ids, self._running

    def descend(self, is_split: np.ndarray) -> None:
        """Record which nodes of the current level were split. Their child pairs form the next level."""
        self._lines = self._lines[is_split]

    def count(self, rows: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
        """Build each node's cumulative per-feature histograms of target sums (real) and row counts (imaginary)."""
        totals = np.zeros((nodes, len(self.features)), complex)
        values = self._values.take(rows)
        node_offsets = node * len(self.features)
        for feature_bins, start in zip(self._bins, self._starts):
            np.add.at(
                totals.ravel()[start:], node_offsets + feature_bins.take(rows), values
            )
        # Subtract the node total at each feature boundary, so that a single cumsum restarts for every feature.
        totals[:, self._starts[1:]] -= totals[:, self.features == 0].sum(
            axis=1, keepdims=True
        )
        return totals.cumsum(axis=1, out=totals)


@dataclass(frozen=True)
class Splitter:
    """Splits nodes subject to depth and size limits. ``widths`` holds the number of bins per feature."""

    widths: tuple[int, ...]
    max_depth: int
    min_split: int
    min_leaf: int

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(self.widths) - 1)

    def may_split(self, sizes: np.ndarray, depth: int) -> np.ndarray:
        """Return whether nodes of these ``sizes`` can be split at this ``depth``."""
        return (sizes >= max(self.min_split, 2 * self.min_leaf)) & (
            depth < self.max_depth
        )

    def histogram(self, bins: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the row counts (index 0) and target sums (index 1) for each bin of each feature."""
        totals = np.zeros(sum(self.widths), complex)
        row_stats = targets + 1j
        for feature_bins, feature_totals in zip(
            bins, np.split(totals, np.cumsum(self.widths)[:-1])
        ):
            np.add.at(feature_totals, feature_bins.astype(np.intp), row_stats)
        return np.array([totals.imag, totals.real])

    def split(self, histogram: np.ndarray, depth: int) -> dict[str, int | float]:
        """Find a node's best split and return its fields, plus the left child's row count as ``left_cover``."""
        cumulative = [
            hist.cumsum(axis=1)
            for hist in np.split(histogram, np.cumsum(self.widths)[:-1], axis=1)
        ]
        (size, total), best = cumulative[0][:, -1], np.zeros(1, np.int64)
        for feature, (left, sums) in enumerate(
            cumulative if self.may_split(size, depth) else []
        ):
            gains = (sums - left * (total / size)) ** 2 * self._weights(left, size)
            best = np.maximum(
                best, _encode_split_scores(gains, feature, np.arange(len(left))).max()
            )
        feature, split_bin = (int(values[0]) for values in _decode_split_scores(best))
        stats = {
            "value": float(total / size),
            "cover": int(size),
            "left_cover": int(cumulative[feature][0, split_bin]),
        }
        return {"feature": feature, "bin": split_bin, **stats}

    def running(self, histograms: np.ndarray, features: Sequence[int]) -> np.ndarray:
        """Return per-feature cumulative sums, given one row of concatenated feature histograms per node."""
        ends = np.cumsum([self.widths[feature] for feature in features])
        return np.hstack(
            [hist.cumsum(axis=1) for hist in np.split(histograms, ends[:-1], axis=1)]
        )

    def splits(
        self, cumulative: np.ndarray, features: Sequence[int], depth: int
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best feature, split bin and left-child totals.

        ``cumulative`` holds target sums in its real part and row counts in its imaginary part.
        """
        widths = [self.widths[feature] for feature in features]
        keys = np.repeat(features, widths), np.concatenate(
            [np.arange(width) for width in widths]
        )
        cells, gains = self._best_cells(cumulative)
        scores = _encode_split_scores(
            gains * self.may_split(cumulative.imag[:, -1], depth),
            *(key[cells] for key in keys),
        )
        return *_decode_split_scores(scores), cumulative[np.arange(len(cells)), cells]

    def branch(
        self, bins: np.ndarray, targets: np.ndarray, start: np.void
    ) -> np.ndarray:
        """Grow the subtree rooted at ``start`` from all rows that reach it, and return its nodes in level order."""
        rows = np.arange(len(targets))
        node = np.zeros(len(targets), np.int64)
        levels = []
        count = 0
        bins, histograms = np.ascontiguousarray(bins), _CumulativeHistograms(
            bins, targets
        )
        while len(rows):
            depth = start["depth"] + len(levels)
            sizes = np.bincount(node)
            means = np.bincount(node, targets.take(rows)) / sizes
            splittable = self.may_split(sizes, depth)
            best = np.zeros(len(sizes), np.int64)
            large = splittable & (sizes > _COUNTED_ROWS)
            if large.any():
                node_ids, cumulative = histograms.of(large, sizes, rows, node)
                cells, gains = self._best_cells(cumulative)
                best[node_ids] = _encode_split_scores(
                    gains, histograms.features[cells], histograms.highest[cells]
                )
            tiny = splittable & (sizes <= _LISTED_ROWS)
            for mask, search in (
                (splittable & ~large & ~tiny, self._best),
                (tiny & ~large, self._best_listed),
            ):
                if len(idx := np.flatnonzero(mask.take(node))):
                    sub_rows = rows.take(idx)
                    sub_node = node.take(idx)
                    slot = (np.cumsum(mask) - 1)[sub_node]
                    residuals = targets.take(sub_rows) - means.take(sub_node)
                    best[mask] = search(
                        bins.take(sub_rows, axis=1), residuals, slot, sizes[mask]
                    )
            feature, split_bin = _decode_split_scores(best)
            is_split = feature != LEAF
            count = count + len(sizes)
            if large.any():
                histograms.descend(is_split)
            left_idx = 2 * (np.cumsum(is_split) - 1)
            fields = {
                "feature": feature,
                "bin": split_bin,
                "left": count + left_idx,
                "value": means,
                "cover": sizes,
            }
            levels.append(
                make_leaf_nodes(len(sizes), tree=start["tree"], depth=depth, **fields)
            )
            if not is_split.all():
                active = np.flatnonzero(is_split.take(node))
                rows, node = rows.take(active), node.take(active)
            node = left_idx.take(node) + (
                bins.take((feature * len(targets)).take(node) + rows)
                > split_bin.take(node)
            )
        return np.concatenate(levels)

    def _best_cells(self, cumulative: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and gain of the best split in each ``cumulative`` histogram, taking the first on ties."""
        cells = np.empty(len(cumulative), int)
        best = np.empty(len(cumulative))
        chunk_size = max(1, _CELLS_AT_ONCE // cumulative.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(cumulative), chunk_size)
        ):
            left = cumulative.imag[chunk].copy()
            totals = cumulative[chunk, -1:]
            gains = left * (totals.real / np.maximum(totals.imag, 1))
            gains -= cumulative.real[chunk]
            gains *= gains
            gains *= self._weights(left, totals.imag)
            cells[chunk] = (gains.view(np.int64) | _NAME_MASK).argmax(axis=1)
            best[chunk] = gains[np.arange(len(gains)), cells[chunk]]
        return cells, best

    def _best(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        node: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return each node's best split score, sorting the rows when a feature's histograms would be sparse."""
        rows = np.arange(len(node))
        nodes = len(sizes)
        starts = np.cumsum(sizes) - sizes
        weights = self._weights(rows + 1 - starts.repeat(sizes), sizes.repeat(sizes))
        best = np.zeros(nodes, np.int64)
        row_stats = residuals + 1j
        node_key = node.astype(np.min_scalar_type(nodes))
        for feature, width in enumerate(bins.max(axis=1).astype(int) + 1):
            feature_bins = bins[feature]
            if width * nodes < len(rows):
                cumulative = np.zeros((width, nodes), complex)
                np.add.at(
                    cumulative.ravel(), feature_bins * np.intp(nodes) + node, row_stats
                )
                for i in range(1, width - 1):
                    cumulative[i] += cumulative[i - 1]
                gains = cumulative[:-1].real ** 2 * self._weights(
                    cumulative[:-1].imag, sizes
                )
                scores = _encode_split_scores(
                    gains, feature, np.arange(width - 1)[:, None]
                ).max(axis=0, initial=0)
            else:
                # Stable sorts on small integer types use radix sort, several times faster than a composite-key sort.
                order = feature_bins.argsort(kind="stable")
                order = order.take(node_key.take(order).argsort(kind="stable"))
                feature_bins = feature_bins.take(order)
                gains = residuals.take(order).cumsum() ** 2 * weights
                gains[:-1] *= feature_bins[:-1] != feature_bins[1:]
                scores = np.maximum.reduceat(
                    _encode_split_scores(gains, feature, feature_bins.astype(np.int64)),
                    starts,
                )
            np.maximum(best, scores, out=best)
        return best

    def _best_listed(
        self,
        bins: np.ndarray,
        residuals: np.ndarray,
        node: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return each tiny node's best split score, using a lookup table of row-subset gains shared by all features."""
        order = node.argsort(kind="stable")
        starts = np.cumsum(sizes) - sizes
        best = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes).tolist():
            nodes = np.flatnonzero(sizes == size)
            rows = order.take(starts[nodes] + np.arange(size)[:, None])
            node_bins = bins.take(rows, axis=1)
            sums = np.zeros((1, len(nodes)))
            bitmasks = np.zeros(node_bins.shape, np.uint8)
            for bit, values in enumerate(residuals.take(rows)):
                bitmasks += (node_bins[:, bit, None] <= node_bins).view(
                    np.uint8
                ) * np.uint8(1 << bit)
                sums = np.vstack([sums, sums + values])
            weights = self._weights(
                np.array([bitmask.bit_count() for bitmask in range(1 << size)]), size
            )
            cells = bitmasks * np.intp(len(nodes))
            cells += np.arange(len(nodes))
            scores = _encode_split_scores(sums**2 * weights[:, None], 0, 0).take(cells)
            scores -= node_bins
            best[nodes] = (
                scores.max(axis=1) - (np.arange(len(bins))[:, None] << _BIN_BITS)
            ).max(axis=0)
        return best

    def _weights(self, left: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the factor converting a squared left residual sum to variance reduction; 0 if a child is too small."""
        size_product = left * (sizes - left)
        return (size_product >= self.min_leaf * (sizes - self.min_leaf)) / np.maximum(
            size_product, 1
        )


def _encode_split_scores(
    gains: np.ndarray, feature: int | np.ndarray, highest: np.ndarray
) -> np.ndarray:
    return (gains.view(np.int64) | _NAME_MASK) - (highest + (feature << _BIN_BITS))


def _decode_split_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each score into its feature and highest left bin. The feature is ``LEAF`` if the split has no gain."""
    split_ids = ~scores & _NAME_MASK
    has_gain = scores.view(float) > FLOAT_TOLERANCE**2
    return np.where(has_gain, split_ids >> _BIN_BITS, LEAF), np.where(
        has_gain, split_ids & (1 << _BIN_BITS) - 1, 0
    )
