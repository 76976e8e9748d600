"""Test that truncated sub-forests share computation and match the predictions of separately trained forests."""

from dataclasses import replace

import numpy as np
import pyarrow as pa

from yieldframe.models.splits import Splitter, make_leaf_nodes
from yieldframe.models.trees import LEAF, Cut, TreeEnsemble


def test_cuts_with_same_leaves_share_one_lookup_per_row_and_tree():
    rng, lookup_sizes = np.random.default_rng(1), []
    bins = rng.integers(0, 200, (4, 600)).astype(np.uint8)
    yields = rng.random((2, 600))

    def train_forest(
        num_trees: int, max_depth: int | None, min_split: int
    ) -> TreeEnsemble:
        trees = [
            Splitter((200,) * 4, max_depth or 30, min_split, 1).branch(
                bins, targets, make_leaf_nodes(1)[0]
            )
            for targets in yields
        ]
        nodes = np.concatenate(trees[:num_trees])
        sizes = np.array(list(map(len, trees[:num_trees])))
        fields = {
            "threshold": nodes["bin"] + 0.5,
            "left_node": nodes["left"],
            "right_node": nodes["left"] + 1,
        }
        fields |= {"feature": pa.array(nodes["feature"], mask=nodes["feature"] == LEAF)}
        table = pa.table(
            fields | {"leaf_value": nodes["value"], "cover": nodes["cover"]}
        )
        return TreeEnsemble.of(
            "abcd", table, sizes, np.full(num_trees, 1 / num_trees), 0
        )

    class LookupSpy:
        def take(self, nodes: np.ndarray) -> np.ndarray:
            lookup_sizes.append(np.size(nodes))
            return full_forest.value.take(nodes)

    cuts = [
        Cut(num_trees, max_depth, min_split, 2 / num_trees)
        for num_trees in (1, 2)
        for max_depth in (3, None)
        for min_split in (2, 90)
    ]
    full_forest = train_forest(2, None, 2)
    rows = rng.uniform(0, 200, (500, 4))
    predictions = replace(full_forest, value=LookupSpy()).predict_cuts(rows, cuts)
    np.testing.assert_allclose(
        predictions.T, [train_forest(*cut[:3]).predict(rows) for cut in cuts]
    )
    assert sum(lookup_sizes) == 2 * 4 * len(rows)
