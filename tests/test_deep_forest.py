"""Test that forests trained by subtree choose optimal splits, respect size limits and depend only on the input rows."""

from dataclasses import replace

import numpy as np
import pytest

from tests.support import column
from yieldframe.models import deep_forest, regressors
from yieldframe.models.splits import Splitter, make_leaf_nodes
from yieldframe.models.trees import LEAF


@pytest.fixture
def by_branch(monkeypatch):
    """Force small forests onto the large-forest training path, with several subtrees per tree."""
    monkeypatch.setattr(regressors, "DEEP_FOREST_DEPTH", 0)
    monkeypatch.setattr(regressors, "DEEP_FOREST_ROWS", 0)
    monkeypatch.setattr(deep_forest, "BRANCH_ROWS", 300)


def test_every_subtree_node_has_optimal_split():
    rng = np.random.default_rng(1)
    bin_counts = (3, 5, 40, 257)
    bins = np.array(
        [rng.integers(0, num_bins, 400) for num_bins in bin_counts], np.uint16
    )
    yields = bins[2] / 10 + rng.random(400)
    splitter = Splitter(bin_counts, 8, 7, 2)
    nodes = splitter.branch(bins, yields, make_leaf_nodes(1)[0])
    queue = [(0, np.arange(400))]

    def compute_sse(row_ids: np.ndarray, left_mask: np.ndarray) -> float:
        children = yields[row_ids[left_mask]], yields[row_ids[~left_mask]]
        return (
            sum(child.var() * len(child) for child in children)
            if min(map(len, children)) >= 2
            else np.inf
        )

    for node_id, row_ids in queue:
        node = nodes[node_id]
        assert (node["cover"], node["value"]) == (
            len(row_ids),
            pytest.approx(yields[row_ids].mean()),
        )
        min_sse = min(
            compute_sse(row_ids, feature_bins <= threshold)
            for feature_bins in bins[:, row_ids]
            for threshold in np.unique(feature_bins)
        )
        assert (node["feature"] == LEAF) == (
            len(row_ids) < 7 or node["depth"] == 8 or min_sse == np.inf
        )
        histogram_split = splitter.split(
            splitter.histogram(bins[:, row_ids], yields[row_ids]), node["depth"]
        )
        assert (histogram_split["feature"], histogram_split["bin"]) == (
            node["feature"],
            node["bin"],
        )
        if node["feature"] != LEAF:
            left_mask = bins[node["feature"], row_ids] <= node["bin"]
            assert compute_sse(row_ids, left_mask) == pytest.approx(min_sse)
            queue += [
                (node["left"], row_ids[left_mask]),
                (node["left"] + 1, row_ids[~left_mask]),
            ]
    assert len(queue) == len(nodes) > 100
