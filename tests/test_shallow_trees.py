"""Models trained level-wise find the best splits, depend only on the input rows, and share passes over the data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests.support import column
from yieldframe.models import histograms
from yieldframe.models import trainer as training_module
from yieldframe.models.splits import make_leaf_nodes
from yieldframe.runtime import shared_folder


@pytest.fixture(autouse=True)
def by_level(monkeypatch):
    """Force level-wise training, normally reserved for large matrices."""
    monkeypatch.setattr(training_module, "BY_LEVEL_ROWS", 0)


@pytest.mark.parametrize("kind, last", [(np.uint8, 255), (np.uint16, 256)])
def test_leaf_indices_are_correct_for_each_bin_dtype(kind, last):
    nodes = make_leaf_nodes(15, depth=(np.arange(15) + 1) // 2)
    thresholds = [0, 1, 2, 3, 4, 254, 255]
    for field, values in {
        "feature": 0,
        "bin": thresholds,
        "left": np.arange(1, 15, 2),
    }.items():
        nodes[field][:-1:2] = values
    leaf_indices = histograms.find_leaf_indices(
        nodes, np.array([[0, 4, 5, 255, last]], kind)
    )
    assert list(leaf_indices) == [1, 9, 11, 13, 13 + (last > 255)]
