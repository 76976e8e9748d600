"""Scoring minimises node lookups and matches a naive traversal of each tree."""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from yieldframe.models.splits import Splitter, make_leaf_nodes
from yieldframe.models.trees import LEAF, Cut, TreeEnsemble


class AccessCountingArray(np.ndarray):
    """An array that counts the elements accessed through ``take``."""

    taken = 0

    def take(self, indices: np.ndarray) -> np.ndarray:
        self.taken += np.size(indices)
        return np.asarray(self).take(indices)


def ensemble(*tree_params: tuple[int, int]) -> TreeEnsemble:
    """Build a four-feature ensemble with one tree per (max depth, min split size) pair."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 200, (4, 600)).astype(np.uint8)
    yields = rng.random(600)
    trees = [
        Splitter((200,) * 4, depth, min_split, 1).branch(
            bins, yields, make_leaf_nodes(1)[0]
        )
        for depth, min_split in tree_params
    ]
    nodes = np.concatenate(trees)
    sizes = np.array(list(map(len, trees)))
    fields = {
        "threshold": nodes["bin"] * 1.0,
        "left_node": nodes["left"],
        "right_node": nodes["left"] + 1,
    }
    fields |= {"feature": pa.array(nodes["feature"], mask=nodes["feature"] == LEAF)}
    table = pa.table(fields | {"leaf_value": nodes["value"], "cover": nodes["cover"]})
    return TreeEnsemble.of("abcd", table, sizes, np.arange(1.0, len(trees) + 1), 0)


def test_predict_skips_per_row_node_lookups_in_upper_levels():
    trees = ensemble((0, 2), (1, 2), (4, 2), (6, 2), (6, 300))
    rng = np.random.default_rng(2)
    rows = rng.choice([*range(200), *[np.nan, np.inf, -np.inf] * 9], (500, 4))

    def traverse(node: int, row: np.ndarray) -> float:
        while trees.feature[node] != LEAF:
            node = trees.children[
                node, 0 if row[trees.feature[node]] <= trees.threshold[node] else 1
            ]
        return trees.value[node]

    instrumented = replace(trees, threshold=trees.threshold.view(AccessCountingArray))
    tree_predictions = (
        np.array([traverse(root, row) for row in rows]) for root in trees.roots
    )
    expected = sum(
        weight * predictions
        for weight, predictions in zip(trees.weights, tree_predictions)
    )
    assert list(instrumented.predict(rows)) == list(
        expected
    ) and instrumented.threshold.taken <= 2 * 2 * len(rows)
    assert trees.predict(rows[:0]).shape == (0,)


def test_unpruned_models_are_scored_without_cover_lookups():
    trees = ensemble((7, 2), (3, 2))
    rows = np.random.default_rng(2).uniform(0, 200, (500, 4))
    instrumented = replace(trees, cover=trees.cover.view(AccessCountingArray))
    predictions = instrumented.predict_cuts(
        rows, [Cut(1, None, 0, 2.0), Cut(2, None, 2, 1.0)]
    )
    assert predictions.T.tolist() == [
        list(2 * ensemble((7, 2)).predict(rows)),
        list(trees.predict(rows)),
    ]
    assert instrumented.cover.taken == 0
