"""Test that subtree training limits per-row work and finds the same splits as an exhaustive per-node search."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from yieldframe.functions.arrays import as_vectors
from yieldframe.models import splits
from yieldframe.models.bins import BINS
from yieldframe.models.deep_forest import DeepForest
from yieldframe.models.splits import Splitter, make_leaf_nodes
from yieldframe.models.trees import LEAF


def test_histogram_is_accumulated_only_for_smaller_sibling(monkeypatch):
    rng = np.random.default_rng(1)
    bin_counts = (4, 9, 30)
    update_sizes = []
    bins = np.array(
        [rng.integers(1, num_bins, 8000) for num_bins in bin_counts], np.uint8
    )
    yields = 1000 + bins.sum(axis=0) + rng.random(8000)
    splitter = Splitter(bin_counts, 5, 2, 2)

    def spy_add_at(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
        update_sizes.append(len(indices))
        np.add.at(totals, indices, values)

    monkeypatch.setattr(
        splits,
        "np",
        SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=spy_add_at)}),
    )
    nodes = splitter.branch(bins, yields, make_leaf_nodes(1)[0])
    assert sum(update_sizes) <= bins.size * (1 + 4 / 2)

    monkeypatch.setattr(splits, "_COUNTED_ROWS", len(yields))
    expected = splitter.branch(bins, yields, make_leaf_nodes(1)[0])
    assert len(nodes) == 63 and nodes.tolist() == expected.tolist()


@pytest.mark.parametrize("min_leaf", [1, 2, 3])
def test_small_nodes_get_best_split_without_per_feature_search(monkeypatch, min_leaf):
    rng = np.random.default_rng(min_leaf)
    splitter = Splitter((2, 5, 300), 30, 2, min_leaf)
    monkeypatch.setattr(Splitter, "_best", None)
    for num_rows in [*range(1, 9)] * 20:
        bins = np.array(
            [rng.integers(0, num_bins, num_rows) for num_bins in splitter.widths],
            np.uint16,
        )
        yields = rng.random(num_rows)
        sse_by_split = {
            (feature, threshold): sum(
                child.var() * len(child)
                for child in (
                    yields[feature_bins <= threshold],
                    yields[feature_bins > threshold],
                )
            )
            for feature, feature_bins in enumerate(bins)
            for threshold in np.unique(feature_bins)
            if min_leaf <= (feature_bins <= threshold).sum() <= num_rows - min_leaf
        }
        expected = min(
            sse_by_split,
            key=lambda split: round(sse_by_split[split], 12),
            default=(LEAF, 0),
        )
        assert (
            splitter.branch(bins, yields, make_leaf_nodes(1)[0])[["feature", "bin"]][
                0
            ].tolist()
            == expected
        )


def test_rows_are_routed_only_through_trees_with_pending_nodes(monkeypatch):
    forest = DeepForest(Splitter((10, 10), 20, 2, 1), range(2), 1.0, 1)
    top_nodes = make_leaf_nodes(8)
    for name, values in {
        "feature": [0, 1, 1],
        "bin": [4, 2, 6],
        "left": [2, 4, 6],
    }.items():
        top_nodes[name][[0, 1, 3]] = values
    ids = np.arange(100)
    sampled_trees = []
    original_sampler = DeepForest._drawn
    columns = {
        "yield": ids * 1.0,
        "lot": ids / 100,
        BINS: as_vectors(np.column_stack([ids // 10, ids % 10])),
    }
    monkeypatch.setattr(
        DeepForest,
        "_drawn",
        lambda self, sample_keys, tree: sampled_trees.append(tree)
        or original_sampler(self, sample_keys, tree),
    )
    (actual,) = forest._rows_at(
        top_nodes, np.array([7, 2]), forest._pack(iter([pa.record_batch(columns)]))
    )
    expected = {0: list(ids[(ids >= 50) & (ids % 10 > 6)]), 1: list(ids[:50])}
    assert {
        index: list(yields) for index, _, yields in actual
    } == expected and sampled_trees == [0]
    assert all((10 * bins[0] + bins[1] == yields).all() for _, bins, yields in actual)
