"""Attributions match brute-force Shapley values computed over all feature subsets."""

import math
import shutil
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import make_df, panel, collect_sorted
from yieldframe.domain import CLIMATE_COLUMNS
from yieldframe.functions.arrays import vector
from yieldframe.models import trees
from yieldframe.models.saved import (
    SAVED_FEATURES,
    load_saved_model,
    saved_feature_vector,
)
from yieldframe.plans import scoring, whatif
from yieldframe.sources.tables import SAVED_TREES


def split(feature: str, threshold: float, left: int, right: int, cover: int) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "left_node": left,
        "right_node": right,
        "cover": cover,
    }


def leaf(value: float, cover: int) -> dict:
    return {"leaf_value": value, "cover": cover}


REPEATED_FEATURE_TREE = [
    split("temperature", 20, 2, 1, 10),
    leaf(1, 3),
    split("rainfall", 500, 3, 4, 7),
    leaf(2, 2),
    split("temperature", 10, 5, 6, 5),
    leaf(7, 1),
    leaf(-4, 4),
]
SMALL_MODEL = [
    {"tree_id": 1, "model": "small", "weight": 1.0, "nodes": [leaf(3, 10)]},
    {"tree_id": 2, "model": "small", "weight": 0.5, "nodes": REPEATED_FEATURE_TREE},
]


def brute_force_shapley(
    model: list[dict], inputs: dict[str, np.ndarray]
) -> tuple[dict[str, np.ndarray], float, np.ndarray]:
    """Return each feature's Shapley values, the base value and the model's predictions."""

    def evaluate_node(nodes: list[dict], node_index: int, coalition: frozenset):
        node = nodes[node_index]
        if node.get("feature") is None:
            return node["leaf_value"]
        left = node["left_node"]
        right = node["right_node"]
        if node["feature"] in coalition:
            left_weight = inputs[node["feature"]] <= node["threshold"]
        else:
            left_weight = nodes[left]["cover"] / node["cover"]
        return left_weight * evaluate_node(nodes, left, coalition) + (
            1 - left_weight
        ) * evaluate_node(nodes, right, coalition)

    split_features = [
        frozenset(node.get("feature") for node in tree["nodes"]) for tree in model
    ]

    @cache
    def evaluate_tree(index: int, coalition: frozenset):
        return model[index]["weight"] * evaluate_node(
            model[index]["nodes"], 0, coalition
        )

    @cache
    def evaluate_model(coalition: frozenset):
        return sum(
            evaluate_tree(index, coalition & features)
            for index, features in enumerate(split_features)
        )

    shapley_values = {}
    for name in inputs:
        other_features = [other for other in inputs if other != name]
        shapley_values[name] = np.zeros(len(inputs[name])) + sum(
            (
                evaluate_model(frozenset((*coalition, name)))
                - evaluate_model(frozenset(coalition))
            )
            / (len(inputs) * math.comb(len(other_features), size))
            for size in range(len(inputs))
            for coalition in combinations(other_features, size)
        )
    return (
        shapley_values,
        evaluate_model(frozenset()),
        evaluate_model(frozenset(inputs)),
    )


def test_saved_model_attributions_are_additive_and_match_brute_force(spark, odd_data):
    result_pdf = scoring.shapley_attributions(spark, odd_data).toPandas()
    wide_pdf = result_pdf.pivot(index="row_id", columns="feature")
    inputs = wide_pdf["feature_value"]
    attributions = wide_pdf["attribution"]
    totals = result_pdf.groupby("row_id")[["base_value", "prediction"]].first()
    np.testing.assert_allclose(
        totals.base_value + attributions.sum(axis=1), totals.prediction, atol=1e-9
    )

    model = pq.read_table(
        f"{odd_data}/saved_trees.parquet", filters=[("model", "=", "sampled_boosting")]
    ).to_pylist()
    shapley_values, _, predictions = brute_force_shapley(
        model, {name: inputs[name].to_numpy()[::40] for name in SAVED_FEATURES}
    )
    np.testing.assert_allclose(
        attributions[list(SAVED_FEATURES)][::40].T,
        list(shapley_values.values()),
        atol=1e-9,
    )
    np.testing.assert_allclose(totals.prediction.to_numpy()[::40], predictions)


def test_model_splitting_on_unknown_feature_raises(spark):
    model = trees.load_models(
        make_df(spark, SAVED_TREES, SMALL_MODEL), ["temperature"]
    )["small"]
    with pytest.raises(ValueError, match="rainfall"):
        model.with_prediction(panel(spark, {}), vector(["temperature"]))


def test_pruning_produces_valid_tree_without_unreachable_nodes():
    ensemble = trees.to_ensemble(
        pa.Table.from_pylist(SMALL_MODEL, to_arrow_schema(SAVED_TREES.schema)),
        CLIMATE_COLUMNS,
    )
    _, nodes = ensemble.pruned(6).rows("small")["nodes"].to_pylist()
    structure = [
        (node["feature"], node["left_node"], node["right_node"]) for node in nodes
    ]
    assert structure == [
        ("temperature", 2, 1),
        (None,) * 3,
        ("rainfall", 3, 4),
        (None,) * 3,
        (None,) * 3,
    ]
    assert list(ensemble.pruned(11).sizes) == [1, 1]


def test_statistical_requests_do_not_require_saved_model(spark, small_data, tmp_path):
    for name in ("crop_panel", "whatif_requests"):
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)
    responses_df = whatif.answer_whatif_requests(spark, str(tmp_path)).where(
        "status = 'ok' AND predicted_yield >= 5"
    )
    assert collect_sorted(responses_df.select("model").distinct()) == [("statistical",)]
