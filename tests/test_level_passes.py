"""The level-wise histogram passes that train shallow trees avoid unnecessary work."""

import gc
from types import SimpleNamespace

import numpy as np
import pytest

from yieldframe.models import histograms
from yieldframe.models.splits import make_leaf_nodes


@pytest.fixture(autouse=True)
def thawed():
    """Unfreeze objects frozen by in-process histogram passes so they can be garbage collected."""
    yield
    gc.unfreeze()


def test_histogram_pass_excludes_existing_objects_from_gc():
    gc.unfreeze()
    tracked_before = len(gc.get_objects())
    list(histograms.count((), 1.0, [], iter([])))
    assert len(gc.get_objects()) < tracked_before / 100


@pytest.mark.parametrize("kind, widest", [(np.uint8, 256), (np.uint16, 257)])
def test_low_cardinality_features_share_scatter_adds_but_keep_separate_histograms(
    monkeypatch, kind, widest
):
    rng = np.random.default_rng(1)
    bin_counts = (2, widest, 7, 3, 50, 9, 4)
    features = [0, 1, 2, 4, 5, 6]
    add_sizes = []
    bins = np.array([rng.integers(0, num_bins, 3000) for num_bins in bin_counts], kind)
    targets = rng.integers(-99, 99, (1, 3000)) / 8
    nodes = make_leaf_nodes(3, depth=[0, 1, 1])
    nodes["feature"][0], nodes["bin"][0], nodes["left"][0] = 3, 0, 1

    def spy_add_at(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
        add_sizes.append(len(indices))
        np.add.at(totals, indices, values)

    monkeypatch.setattr(
        histograms,
        "np",
        SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=spy_add_at)}),
    )
    tree = (nodes, np.array([2, 1]), features, 0, 0)
    block = (bins, targets, np.zeros(3000, np.uint32))
    ((actual,),) = histograms.count(bin_counts, 1.0, [tree], iter([block]))
    for histogram, mask in zip(actual, (bins[3] > 0, bins[3] == 0)):
        for component, weights in (
            (histogram.real, targets[0, mask]),
            (histogram.imag, None),
        ):
            assert list(component) == list(
                np.hstack(
                    [
                        np.bincount(bins[i, mask], weights, bin_counts[i])
                        for i in features
                    ]
                )
            )
    assert add_sizes == [3000] * 2


def test_subsampling_is_evaluated_only_for_eligible_rows(monkeypatch):
    bins = np.arange(200, dtype=np.uint8)[None]
    sample_keys = np.arange(200, dtype=np.uint32)
    call_sizes, original_drawn = [], histograms.drawn
    targets = np.where(sample_keys % 2, 1.0, np.nan)[None]
    nodes = make_leaf_nodes(3, depth=[0, 1, 1])
    nodes["feature"][0], nodes["bin"][0], nodes["left"][0] = 0, 39, 1
    monkeypatch.setattr(
        histograms,
        "drawn",
        lambda keys, *args: call_sizes.append(len(keys)) or original_drawn(keys, *args),
    )
    ((actual,),) = histograms.count(
        [200],
        0.5,
        [(nodes, np.array([1]), [0], 0, 7)],
        iter([(bins, targets, sample_keys)]),
    )
    assert call_sizes == [20] and list(actual[0].imag) == list(
        (sample_keys < 40)
        & (sample_keys % 2 == 1)
        & original_drawn(sample_keys, 7, 0.5)
    )
