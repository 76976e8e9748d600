"""DuckDB SQL reference queries for the saved models' predictions and error metrics."""

from yieldframe.models.saved import SAVED_FEATURES
from yieldframe.plans.common_sql import (
    HAS_CLIMATE,
    VALID_CLIMATE_AND_YIELD,
    bin_number,
    expand_template,
)
from yieldframe.plans.features_sql import CROP_INTERACTIONS


def predictions(relation: str, passthrough_columns: str) -> str:
    """Build a subquery that scores each row of ``relation`` with non-null crop and climate columns.

    The subquery returns ``passthrough_columns``, ``model`` and ``prediction``.
    """
    return f"""(
    WITH RECURSIVE cases AS (
        SELECT row_number() OVER () AS case_no, {passthrough_columns}, [{expand_template("@", SAVED_FEATURES)}] AS x
        FROM (SELECT *, {CROP_INTERACTIONS} FROM {relation} WHERE crop IS NOT NULL AND {HAS_CLIMATE})
    ), tree_nodes AS (
        SELECT *, list_position({list(SAVED_FEATURES)}, feature) AS axis
        FROM (SELECT tree_id, model, weight, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
              FROM saved_trees)
    ), walk AS (
        SELECT case_no, tree_id, 0 AS node FROM cases, saved_trees
        UNION ALL
        SELECT case_no, tree_id, if(x[axis] <= threshold, left_node, right_node)
        FROM walk JOIN tree_nodes USING (tree_id, node) JOIN cases USING (case_no) WHERE feature IS NOT NULL
    )
    SELECT {passthrough_columns}, model, prediction FROM cases JOIN (
        SELECT case_no, model, sum(weight * leaf_value) AS prediction
        FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY ALL
    ) USING (case_no))"""


_VALID_ROW_PREDICTIONS = predictions(
    f"(FROM crop_panel WHERE {VALID_CLIMATE_AND_YIELD})", "row_id, year, yield"
)
_MODELS = "(SELECT DISTINCT model FROM saved_trees)"
_R2 = "CASE WHEN min(yield) < max(yield) THEN 1 - avg((yield - prediction) ^ 2) / var_pop(yield) END"
_ERRORS = (
    "sqrt(avg((yield - prediction) ^ 2)) AS rmse, avg(abs(yield - prediction)) AS mae"
)
_MAPE = "100 * avg(abs((yield - prediction) / (yield + 0.00001))) AS mape"

SAVED_MODEL_PREDICTIONS = f"FROM {predictions('crop_panel', 'row_id')}"

SAVED_MODEL_ERRORS = f"""
    SELECT model, count(yield) AS row_count, avg((yield - prediction) ^ 2) AS mse, {_ERRORS}, {_R2} AS r2, {_MAPE}
    FROM {_MODELS} LEFT JOIN {_VALID_ROW_PREDICTIONS} USING (model) GROUP BY model"""

ENSEMBLE_ERRORS = f"""
    WITH checked AS {_VALID_ROW_PREDICTIONS}, members AS (
        SELECT model, validation_r2, coalesce(merit / nullif(sum(merit) OVER (), 0), 1 / count(*) OVER ()) AS weight
        FROM (SELECT model, {_R2} AS validation_r2, greatest(coalesce(validation_r2, 0), 0) AS merit
              FROM {_MODELS} LEFT JOIN (FROM checked WHERE year < 2020) USING (model) GROUP BY model)
    ), tested AS (
        SELECT model, yield, prediction FROM checked WHERE year >= 2020
        UNION ALL
        SELECT 'ensemble', yield, sum(weight * prediction)
        FROM checked JOIN members USING (model) WHERE year >= 2020 GROUP BY row_id, yield
    )
    SELECT model, validation_r2, weight, count(yield) AS test_rows, {_R2} AS test_r2, {_ERRORS}, {_MAPE}
    FROM (FROM members UNION ALL SELECT 'ensemble', NULL, NULL) LEFT JOIN tested USING (model)
    GROUP BY model, validation_r2, weight"""

RESIDUAL_BINS = f"""
    WITH axes AS (
        SELECT model, prediction, yield - prediction AS residual, unnest(['residual', 'prediction']) AS axis,
               unnest([yield - prediction, prediction]) AS x
        FROM {_VALID_ROW_PREDICTIONS}
    ), ranges AS (SELECT model, axis, min(x) AS lo, max(x) AS hi FROM axes GROUP BY ALL)
    SELECT model, axis, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, count(x) AS row_count,
           avg(residual) AS mean_residual, avg(prediction) AS mean_prediction
    FROM (SELECT *, unnest(range(if(lo = hi, 1, 50)))::INT AS bin_no FROM ranges)
    LEFT JOIN (SELECT axes.*, {bin_number("x", "lo", "hi")} AS bin_no FROM axes JOIN ranges USING (model, axis))
        USING (model, axis, bin_no)
    GROUP BY ALL"""
